"""How the lake lays out its files (customers, tenants and ids are made up)."""

import glob
import os

from pyspark.sql import functions as F

from cdcweave.plans.jobs import new_lake
from cdcweave.plans.lake import AUDIT_KEY_SCHEMA
from cdcweave.sources.landed import LANDED_SCHEMAS


def local(path):
    return path.removeprefix("file:")


def test_many_small_customers_are_written_by_many_tasks(spark):
    lake = new_lake(spark, "spread")
    users = spark.range(120).select((F.col("id") % 60).alias("customer_id"), F.col("id").alias("user_id"), F.lit("a").alias("name"), F.lit(False).alias("is_deleted"))
    lake.write_snapshot(1, "user", users, ["customer_id"])
    files = glob.glob(f"{local(lake.base)}/user/batch=1/customer_id=*/part-*")
    tasks = {os.path.basename(f).split("-")[1] for f in files}
    assert len({os.path.dirname(f) for f in files}) == 60 and len(files) < 60 + len(tasks)
    assert len(tasks) >= spark.sparkContext.defaultParallelism
    lake.commit(1, "test", ["user"])
    assert lake.read_snapshot("user", LANDED_SCHEMAS["user_dim"]).select(*users.columns).exceptAll(users).isEmpty()


def audit_rows(spark, first, last):
    ids = spark.range(first, last)
    given = {"change_id": F.col("id"), "customer_id": F.col("id") % 60, "tenant_id": F.lit(1), "entity_type": F.lit("USER"), "action": F.lit("UPDATE")}
    types = [column.rsplit(" ", 1) for column in LANDED_SCHEMAS["change_audit"].split(", ")]
    return ids.select(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types])


def test_audited_keys_are_found_without_opening_customer_folders(spark):
    lake = new_lake(spark, "keys")
    prior, old, new = audit_rows(spark, 0, 5), audit_rows(spark, 5, 300), audit_rows(spark, 300, 400)
    lake.write_append(1, "change_audit", old, ["customer_id"])
    lake.commit(1, "test", ["change_audit"])  # a batch that kept no keys
    assert lake.read_audit_keys(prior).count() == 300
    fresh = new_lake(spark, "keys")
    for batch, rows in enumerate((old, new), start=1):
        fresh.commit(batch, "test", fresh.write_audit(batch, rows))
    keys = fresh.read_audit_keys(prior)
    assert sorted(row.change_id for row in keys.collect()) == list(range(400))
    assert keys.columns == [column.split()[0] for column in AUDIT_KEY_SCHEMA.split(", ")]
    assert not any("customer_id=" in path for path in fresh.read_audit_keys().inputFiles())
