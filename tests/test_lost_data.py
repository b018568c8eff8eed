"""Cases in which captured data could be lost without a word. All pages are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cdcweave.operators import progress, reports
from cdcweave.plans.jobs import new_lake
from cdcweave.plans.lake import Lake
from tests.conftest import feed, page_row


def test_a_committed_table_without_its_folder_is_an_error(spark):
    lake = new_lake(spark, "gone")
    lake.commit(1, "stream", ["stream_dims"])
    with pytest.raises(AnalysisException):
        lake.read_snapshot("stream_dims", "customer_id bigint")


def test_appended_batches_are_read_by_one_scan(spark):
    lake: Lake = new_lake(spark, "appended")
    for batch in (1, 2, 3):
        lake.write_append(batch, "rows", spark.createDataFrame([(batch, 10 * batch)], "n long, customer_id long"), ["customer_id"])
        if batch < 3:  # the last one stays uncommitted
            lake.commit(batch, "stream", ["rows"])
    rows = lake.read_appended("rows", "n bigint, customer_id bigint")
    assert sorted(map(tuple, rows.collect())) == [(1, 10), (2, 20)]
    assert "Union" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_with_only_failed_pages_keep_an_offset(spark):
    pages = feed(spark, [page_row(1, [], status=503), page_row(2, [], tenant=3, status=503, start=9)])
    heads = spark.createDataFrame([], "cycle_no bigint, customer_id bigint, tenant_id bigint, head bigint")
    cursor = spark.createDataFrame([(1, 3, 9)], "customer_id bigint, tenant_id bigint, next_change_offset bigint")
    found = progress.offset_commit(cursor, progress.page_offsets(pages, heads))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (1, 3, 9)]


def test_pair_ranks_have_no_gaps_on_many_pairs(spark):
    pairs = spark.range(200_000).select(F.col("id").alias("fetch_id"), (F.col("id") % 5_000).alias("customer_id"), F.col("id").alias("tenant_id"))
    entries = pairs.withColumn("position", F.explode(F.sequence(F.lit(0), (F.col("fetch_id") % 3).cast("int"))))
    ranks = reports.pair_skew_report(entries, pairs)
    assert tuple(ranks.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (200_000, 1, 200_000)
    assert [tuple(r) for r in ranks.orderBy("rank").select("customer_id", "tenant_id", "entries").limit(2).collect()] == [(0, 5_000, 3), (0, 20_000, 3)]


def _landed(spark, name, pages):
    lake = new_lake(spark, name)
    landing = f"{lake.base}/landing/feed_pages"
    feed(spark, pages).coalesce(1).write.parquet(landing)
    return lake, landing
