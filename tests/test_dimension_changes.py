"""Published changes lead from the first state to the state at the end of every cycle, and none is idle."""

import os

import pytest
from pyspark.sql import functions as F

from cdcweave.plans import changes, queries
from cdcweave.sources import Landed


def final_rows(spark, root):
    """All ten dimensions as the capture plans give them."""
    found = {tuple(row)[:3]: (row[3], None, row[4]) for row in queries.stream_dimensions(spark, root).collect()}
    for table, name, parent in (("provider", "providers", None), ("model", "models", "provider_id"), ("mcp_server", "mcp_servers", None), ("mcp_tool", "mcp_tools", "mcp_server_id"), ("tenant", "tenants", None)):
        for row in getattr(queries, f"capture_{name}")(spark, root).collect():
            own = row.asDict()
            found[table, own.get("customer_id", 0), own[f"{table}_id"]] = (own["name"], own[parent] if parent else None, own["is_deleted"])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_lead_to_the_state_of_every_cycle(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = sorted(changes.dimension_changes(spark, root).collect(), key=lambda row: row.cycle_no)
    state = {("user", row.customer_id, row.user_id): (row.name, None, row.is_deleted) for row in Landed(spark, root).user_dim.collect()}
    last = max(row.cycle_no for row in rows)
    for cycle in range(1, last + 1):
        for row in (row for row in rows if row.cycle_no == cycle):
            key, new = (row.table_name, row.customer_id, row.entity_id), (row.name, row.parent_id, row.is_deleted)
            assert state.get(key) != new
            state[key] = new
        if cycle in (1, last // 2):
            expected = {tuple(row)[:3]: (row.name, None, row.is_deleted) for row in queries.stream_dimensions(spark, root, max_cycle=cycle).collect()}
            assert {key: row for key, row in state.items() if key[0] in {name for name, _, _ in expected}
                    and key[0] not in ("provider", "model", "mcp_server", "mcp_tool", "tenant")} == expected
    assert state == final_rows(spark, root)
    assert len(rows) == len({tuple(row)[:4] for row in rows})


def test_a_change_that_is_undone_within_a_cycle_is_none(spark):
    events = [(1, 1, 7, "a", False), (2, 2, 7, "b", False), (2, 3, 7, "a", False), (3, 4, 7, None, True), (3, 5, 8, None, True), (4, 6, 8, "new", False), (5, 7, 7, "a", False)]
    winners = spark.createDataFrame(events, "cycle_no long, at long, id long, name string, is_tombstone boolean").withColumn("reject_reason", F.lit(None).cast("string"))
    found = changes.net_changes(winners, None, ["id"], ["name"], F.struct("at"))
    assert sorted(map(tuple, found.collect())) == [(1, 7, "a", False), (3, 7, "a", True), (4, 8, "new", False), (5, 7, "a", False)]
