"""Approximate reports stay within their stated error against exact values computed here."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcweave.plans import queries as q
from cdcweave.plans.stream import change_entries
from cdcweave.sources import Landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(request.param)
    return path


def test_distinct_entities_within_five_percent(spark, root):
    e = change_entries(Landed(spark, root).feed_pages).where("entity_type IS NOT NULL AND entity_id IS NOT NULL")
    exact = {(r.customer_id, r.cycle_no): r.n for r in e.groupBy("customer_id", "cycle_no").agg(
        F.count_distinct("entity_type", "entity_id").alias("n")).collect()}
    got = {(r.customer_id, r.cycle_no): r.entities for r in q.distinct_entities_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_actors_within_three_percent(spark, root):
    e = change_entries(Landed(spark, root).feed_pages).where("changed_by IS NOT NULL AND changed_at IS NOT NULL")
    exact = {r.day: r.n for r in e.groupBy(F.to_date("changed_at").alias("day")).agg(
        F.count_distinct("changed_by").alias("n")).collect()}
    got = {r.day: r.actors for r in q.daily_active_actors_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.03 * exact[k] for k in exact)


def test_lag_quantiles_within_one_percent_of_rank(spark, root):
    e = q.shred_changes(spark, root).where("changed_at IS NOT NULL AND entity_type IS NOT NULL")
    pages = Landed(spark, root).feed_pages.select("fetch_id", "fetched_at").dropDuplicates(["fetch_id"])
    lags = e.join(pages, "fetch_id").select(
        "entity_type", ((F.unix_micros("fetched_at") - F.unix_micros("changed_at")) / 1e6).alias("lag")).toPandas()
    got = {r.entity_type: r for r in q.change_lag_quantiles(spark, root).collect()}
    assert set(got) == set(lags.entity_type)
    for etype, grp in lags.groupby("entity_type"):
        vals = np.sort(grp.lag.to_numpy())
        assert got[etype].entries == len(vals)
        for frac, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = vals[max(0, int(np.floor((frac - 0.01) * len(vals))) - 1)]
            hi = vals[min(len(vals) - 1, int(np.ceil((frac + 0.01) * len(vals))))]
            assert lo <= got[etype][col] <= hi, (etype, col)


def test_duplicate_change_ids_match_a_direct_comparison(spark, root):
    import json
    rows = q.shred_changes(spark, root).where("change_id IS NOT NULL").collect()
    groups = {}
    for r in rows:
        content = (r.entity_type, r.action, r.entity_id,
                   None if r.payload is None else json.dumps(json.loads(r.payload), sort_keys=True),
                   None if r.display_payload is None else json.dumps(json.loads(r.display_payload), sort_keys=True))
        groups.setdefault((r.customer_id, r.tenant_id, r.change_id), []).append(content)
    want = sorted((*k, len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1)
    got = sorted(tuple(r) for r in q.duplicate_change_ids(spark, root).collect())
    assert got == want
