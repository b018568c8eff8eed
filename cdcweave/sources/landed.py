"""Readers for landed responses and prior lake state.

Every table is read with an explicit schema, so nothing is inferred, ids
stay BIGINT and Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Schemas of the landed inputs and of the prior lake state.
LANDED_SCHEMAS: dict[str, str] = {
    "feed_pages": (
        "fetch_id bigint, cycle_no bigint, customer_id bigint, tenant_id bigint, "
        "pair_order bigint, page_no bigint, start_offset bigint, status int, "
        "fetched_at timestamp, body string"
    ),
    "poll_pages": (
        "fetch_id bigint, cycle_no bigint, customer_id bigint, tenant_id bigint, "
        "pair_order bigint, page_no bigint, start_offset bigint, head_change_id bigint, "
        "status int, fetched_at timestamp, body string"
    ),
    "registry_pages": "fetch_id bigint, cycle_no bigint, start_offset bigint, fetched_at timestamp, body string",
    "catalogue_pulls": (
        "pull_id bigint, cycle_no bigint, object_type string, revision bigint, "
        "updated_since string, fetched_at timestamp, body string"
    ),
    "tenant_pulls": (
        "pull_id bigint, cycle_no bigint, customer_id bigint, tenant_id bigint, "
        "fetched_at timestamp, body string"
    ),
    "change_cursor": "customer_id bigint, tenant_id bigint, next_change_offset bigint",
    "change_audit": (
        "change_id bigint, customer_id bigint, tenant_id bigint, entity_type string, "
        "entity_id bigint, action string, activation_id bigint, txn_id bigint, "
        "changed_at timestamp, changed_by bigint, payload string, display_payload string"
    ),
    "user_dim": "customer_id bigint, user_id bigint, name string, is_deleted boolean",
}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_landed(self.spark, self.root, name)
