"""Dimensions whose pages arrive in any order, in any batches and more than once (ids and names are made up)."""

import glob
import random

import pytest

from cdcweave.plans import jobs
from cdcweave.plans.live import PriorState, next_cycle
from cdcweave.sources.landed import LANDED_SCHEMAS
from tests.conftest import feed, page_row, user, user_dim


def pages():
    """Pages of two tenants who share users, with tombstones, poison and a change without an id."""
    rng, rows = random.Random(4), []
    for fetch in range(24):
        entries = [user(fetch * 10 + i, rng.choice(["CREATE", "UPDATE", "DELETE", None]), rng.randrange(6), rng.choice(["a", "b", "c", None])) for i in range(3)]
        entries.append(user(None, "UPDATE", rng.randrange(6), f"no id {fetch}"))
        rows.append(page_row(fetch, entries, cycle=1 + fetch // 8, tenant=1 + fetch % 2, pair_order=fetch % 2, page_no=fetch % 8 // 2, next_offset=fetch * 10 + 4))
    return rows


def walked(rows, stored):
    """Rows and their writers, one page at a time in apply order."""
    import json
    state = {user_id: (name, deleted, (None,) * 3, (None,) * 3) for _, user_id, name, deleted in stored}
    for _, cycle, _, tenant, _, _, _, _, _, body in sorted(rows, key=lambda r: (r[1], r[4], r[5], r[0])):
        best = {}
        for position, e in enumerate(json.loads(body)["entries"]):
            key, rank = int(e["machine"]["userId"]), (e.get("id") is not None, int(e.get("id") or 0), position)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, e)
        for key, (_, e) in best.items():
            name, action, origin = e["machine"].get("userName"), e["action"], (cycle, tenant, int(e["id"]) if e.get("id") else None)
            if action == "DELETE" and key in state:
                state[key] = (state[key][0], True, state[key][2], origin)
            elif action not in (None, "DELETE") and name is not None:
                state[key] = (name, False, origin, origin)
    return {(key, name, deleted, *upsert, *last) for key, (name, deleted, upsert, last) in state.items()}


def batch(spark, lake, prior, rows, number):
    registry = spark.createDataFrame([], LANDED_SCHEMAS["registry_pages"])
    return jobs.stream_batch(lake, number, prior, feed(spark, rows), registry)


def test_batches_append_changed_keys_and_idle_ones_write_nothing(spark):
    prior, lake, rows = PriorState.empty(spark), jobs.new_lake(spark, "changes"), pages()
    assert not batch(spark, lake, prior, [], 1)
    assert not batch(spark, lake, prior, [page_row(50, [], start=1, next_offset=1)], 1)
    assert lake.commits() == [] and next_cycle(lake) == 1
    assert batch(spark, lake, prior, rows, 1) and next_cycle(lake) == 4
    prior.change_cursor = lake.read_snapshot("change_cursor", LANDED_SCHEMAS["change_cursor"])
    assert batch(spark, lake, prior, [page_row(60, [user(900, "UPDATE", 3, "new")], cycle=5, tenant=1, start=500, next_offset=901)], 2)
    appended = spark.read.parquet(f"{lake.base}/stream_states/batch=2")
    assert [(row.k0, row.upsert.attrs.d0) for row in appended.collect()] == [(3, "new")]
    assert lake.commits()[1]["metrics"]["changed_user"] == 1


def test_a_bad_page_fails_its_own_cycle_only(spark):
    prior, lake = PriorState.empty(spark), jobs.new_lake(spark, "one-bad")
    rows = [page_row(1, [user(1, "CREATE", 10, "a")], cycle=1), page_row(2, [user(2, "CREATE", 11, "b")], cycle=2), page_row(3, [], cycle=2, page_no=1, status=503),
            page_row(4, [user(2, "CREATE", 11, "again")], cycle=3, start=2)]
    assert batch(spark, lake, prior, rows, 1)
    assert sorted((row.entity_id, row.name) for row in jobs.read_stream_dims(lake, prior).collect()) == [(10, "a"), (11, "again")]
    assert lake.commits()[0]["metrics"]["failed_cycles"] == 1
    with pytest.raises(jobs.BadPagesError):
        batch(spark, lake, prior, rows[1:3], 2)
