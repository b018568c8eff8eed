"""The command line lists the jobs and writes a job's result."""

import os
import tempfile

from cdcweave.__main__ import job_names, main


def test_job_list_covers_the_dimension_and_report_jobs():
    names = job_names()
    assert {"capture_users", "audit_append", "offset_commit", "merge_counts", "capture_tenants"} <= set(names)


def test_query_writes_parquet(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "user")
    assert main(["query", "capture_users", "--root", os.path.join(data_dir, "sf0.001"), "--out", out,
                 "--partition-by", "customer_id"]) == 0
    assert spark.read.parquet(out).count() == 274
