"""Capture jobs that store what they compute and return what was stored.

Each runs a whole phase over everything landed as one atomic batch: the change-feed
phase writes dimensions, audit, quarantine and offsets, the catalogue phase dimensions,
cursors and revision. A failed batch leaves nothing visible. ``plans.queries`` has the
same results as plans alone, for reports that only look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.plans import jobs, queries
from cdcweave.plans.lake import Lake
from cdcweave.sources import Landed
from cdcweave.sources.landed import LANDED_SCHEMAS
from cdcweave.specs import CATALOGUE_SPECS, STREAM_SPECS, spec_by_table


def feed_phase(spark: SparkSession, root: str) -> tuple[Lake, Landed]:
    """Apply all landed change pages to a fresh lake."""
    landed, lake = Landed(spark, root), jobs.new_lake(spark, "feed")
    jobs.run_stream(lake, landed, jobs.cycle_batches(landed.feed_pages, None))
    return lake, landed


def _dimension(spark: SparkSession, root: str, table: str) -> DataFrame:
    lake, landed = feed_phase(spark, root)
    return jobs.read_table(lake, landed, spec_by_table(STREAM_SPECS, table))


def capture_users(spark: SparkSession, root: str) -> DataFrame:
    """The stored user dimension after the change-feed phase."""
    return _dimension(spark, root, "user")


def capture_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """The stored workspace dimension after the change-feed phase."""
    return _dimension(spark, root, "workspace")


def capture_groups(spark: SparkSession, root: str) -> DataFrame:
    """The stored user-group dimension after the change-feed phase."""
    return _dimension(spark, root, "group")


def capture_access_rules(spark: SparkSession, root: str) -> DataFrame:
    """Both stored access-rule dimensions after the change-feed phase."""
    dims = jobs.read_stream_dims(*feed_phase(spark, root))
    return dims.where(F.col("table_name").isin(*queries.RULE_TABLES)).withColumnRenamed("entity_id", "rule_id")


def audit_append(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the change-feed phase appended to the audit log. The commit record counts malformed entries."""
    lake, _ = feed_phase(spark, root)
    return lake.read_audit(LANDED_SCHEMAS["change_audit"], spark.createDataFrame([], LANDED_SCHEMAS["change_audit"]))


def poison_rows(spark: SparkSession, root: str) -> DataFrame:
    """The events that the change-feed phase put in quarantine. The commit record counts them per table."""
    lake, _ = feed_phase(spark, root)
    schema = "table_name string, fetch_id bigint, position int, customer_id bigint, entity_key bigint, reason string"
    return lake.read_appended("stream_rejects", schema, spark.createDataFrame([], schema))


def envelope_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The entries that the change-feed phase set aside because the audit cannot take them. The commit record counts them."""
    lake, _ = feed_phase(spark, root)
    schema = "fetch_id bigint, position int, customer_id bigint, tenant_id bigint, bad_id boolean, bad_type boolean, bad_action boolean"
    return lake.read_appended("envelope_rejects", schema, spark.createDataFrame([], schema))


def page_validation(spark: SparkSession, root: str) -> DataFrame:
    """The unusable pages that the change-feed phase met. It committed nothing from their cycles.

    If nothing could be committed at all, no list was stored either and the pages are
    checked again.
    """
    try:
        lake, _ = feed_phase(spark, root)
    except jobs.BadPagesError:
        return queries.page_validation(spark, root)
    if not lake.commits():
        return queries.page_validation(spark, root)
    schema = "fetch_id bigint, cycle_no bigint, customer_id bigint, tenant_id bigint, reason string"
    return lake.read_appended("bad_pages", schema, spark.createDataFrame([], schema))


def offset_commit(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's stored offset after the change-feed phase, which replaces the rows of pairs that moved."""
    lake, landed = feed_phase(spark, root)
    stored = lake.read_snapshot("change_cursor", LANDED_SCHEMAS["change_cursor"])
    return queries.offset_commit(spark, root) if stored is None else stored


def registry_offset_commit(spark: SparkSession, root: str) -> DataFrame:
    """The stored registry offset after the change-feed phase; without one, the offset that was first asked for."""
    lake, _ = feed_phase(spark, root)
    stored = lake.read_snapshot("registry_cursor", jobs.REGISTRY_CURSOR_SCHEMA)
    return queries.registry_offset_commit(spark, root) if stored is None else stored


def catalogue_phase(spark: SparkSession, root: str) -> Lake:
    """Apply all landed catalogue and tenant pulls to a fresh lake."""
    landed, lake = Landed(spark, root), jobs.new_lake(spark, "catalogue")
    jobs.catalogue_batch(lake, 1, landed.catalogue_pulls, landed.tenant_pulls, landed.registry_pages)
    return lake


def _catalogue_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = spec_by_table(CATALOGUE_SPECS, table).schema()
    return catalogue_phase(spark, root).read_snapshot(table, schema, spark.createDataFrame([], schema)).select(*schema.names)


def capture_providers(spark: SparkSession, root: str) -> DataFrame:
    """The stored provider dimension after the catalogue phase."""
    return _catalogue_table(spark, root, "provider")


def capture_models(spark: SparkSession, root: str) -> DataFrame:
    """The stored model dimension after the catalogue phase."""
    return _catalogue_table(spark, root, "model")


def capture_mcp_servers(spark: SparkSession, root: str) -> DataFrame:
    """The stored MCP server dimension after the catalogue phase."""
    return _catalogue_table(spark, root, "mcp_server")


def capture_mcp_tools(spark: SparkSession, root: str) -> DataFrame:
    """The stored MCP tool dimension after the catalogue phase."""
    return _catalogue_table(spark, root, "mcp_tool")


def capture_tenants(spark: SparkSession, root: str) -> DataFrame:
    """The stored tenant dimension after the catalogue phase."""
    return _catalogue_table(spark, root, "tenant")


def catalogue_cursor_commit(spark: SparkSession, root: str) -> DataFrame:
    """The stored delta cursors after the catalogue phase."""
    schema = jobs.CATALOGUE_CURSOR_SCHEMA
    return catalogue_phase(spark, root).read_snapshot("catalogue_cursor", schema, spark.createDataFrame([], schema))


def revision_commit(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalogue revision after the catalogue phase; one row with NULL if no registry page announced any."""
    schema = jobs.REVISION_SCHEMA
    return catalogue_phase(spark, root).read_snapshot("catalogue_revision", schema, spark.createDataFrame([(None,)], schema))
