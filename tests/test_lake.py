"""Batch commits on the lake: quarantine and counts per batch, and nothing visible from a cut batch."""

import os

import pytest

from cdcweave.plans import jobs, queries as q
from cdcweave.plans.lake import StopRequested
from cdcweave.sources import Landed


def test_batches_quarantine_poison_and_count_rejects(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    L = Landed(spark, root)
    lake = jobs.new_lake(spark, "rejects")
    jobs.run_stream(lake, L, jobs.cycle_batches(L.feed_pages, 10))
    commits = lake.commits()
    assert len(commits) == 3
    want = {r.table_name: r["count"] for r in q.poison_rows(spark, root).groupBy("table_name").count().collect()}
    for table, n in want.items():
        assert sum(c["metrics"][f"poison_{table}"] for c in commits) == n
    assert sum(c["metrics"]["malformed"] for c in commits) == q.envelope_rejects(spark, root).count()
    quarantined = lake.read_appended("stream_rejects", "fetch_id bigint, position int, cycle_no bigint, "
                                     "customer_id bigint, entity_key bigint, reason string, table_name string")
    got = sorted((r.table_name, r.fetch_id, r.position, r.reason) for r in quarantined.collect())
    exp = sorted((r.table_name, r.fetch_id, r.position, r.reason) for r in q.poison_rows(spark, root).collect())
    assert got == exp


def test_cut_batch_leaves_nothing_visible(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    L = Landed(spark, root)
    lake = jobs.new_lake(spark, "cut", stop_after_writes=2)
    with pytest.raises(StopRequested):
        jobs.run_stream(lake, L, jobs.cycle_batches(L.feed_pages, None))
    assert lake.commits() == []
    assert lake.read_appended("stream_states", jobs.states_schema()) is None


@pytest.mark.parametrize("stop", [3, 7])
def test_resumed_audit_and_offsets_equal_one_run(spark, data_dir, stop):
    from cdcweave.sources.landed import LANDED_SCHEMAS
    root = os.path.join(data_dir, "sf0.01")
    L = Landed(spark, root)
    lake = jobs.resume_run(spark, root, cycles_per_batch=10, stop_after_writes=stop)
    audit = lake.read_audit(LANDED_SCHEMAS["change_audit"], L.change_audit)
    key = ["customer_id", "tenant_id", "change_id"]
    want = L.change_audit.unionByName(q.audit_append(spark, root))
    assert sorted(tuple(r) for r in audit.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())
    appended = lake.read_audit(LANDED_SCHEMAS["change_audit"], None)
    assert appended.count() == appended.select(*key).distinct().count()
    cursor = lake.read_snapshot("change_cursor", LANDED_SCHEMAS["change_cursor"])
    assert sorted(tuple(r) for r in cursor.collect()) == sorted(tuple(r) for r in q.offset_commit(spark, root).collect())
