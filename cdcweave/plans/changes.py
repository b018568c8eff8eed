"""Net changes of all dimensions per poll cycle, for systems that follow the lake without rereading whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.operators.scan import latest_before
from cdcweave.plans.catalogue import catalogue_step, catalogue_winners
from cdcweave.plans.jobs import new_lake
from cdcweave.plans.stream import MERGE_COLUMNS, change_entries, data_cols, merge_keys_long, page_winners, stage_long, stored_long, stream_step
from cdcweave.sources import Landed
from cdcweave.specs import CATALOGUE_SPECS, STREAM_SPECS

CHANGES_SCHEMA = "cycle_no bigint, table_name string, customer_id bigint, entity_id bigint, name string, parent_id bigint, is_deleted boolean"
#: Cycles whose changes to one key are compared by one task.
CYCLES_PER_BUCKET = 1024


def net_changes(winners: DataFrame, stored: DataFrame | None, keys: list[str], data: list[str], step: Column) -> DataFrame:
    """The rows of a dimension that end a cycle new or different: ``cycle_no``, ``keys``, ``data`` and ``is_deleted``.

    ``winners`` are the events to merge in order of ``step``; those with a ``reject_reason``
    are left out. ``stored`` is the state before the first cycle. A key that changes and
    changes back within a cycle gives no row.
    """
    upsert = F.when(~F.col("is_tombstone"), F.struct(step.alias("step"), F.struct(*data).alias("attrs")))
    ends = winners.where(F.col("reject_reason").isNull()).groupBy(*keys, "cycle_no").agg(
        F.max(upsert).getField("attrs").alias("attrs"), F.max_by("is_tombstone", step).alias("is_deleted"))
    if stored is not None:
        ends = ends.unionByName(stored.select(*keys, F.lit(None).cast("bigint").alias("cycle_no"), F.struct(*data).alias("attrs"), "is_deleted"))
    bucket = F.coalesce(F.floor(F.col("cycle_no") / CYCLES_PER_BUCKET), F.lit(-1))
    ends = latest_before(ends, keys, ["cycle_no"], {"old": F.col("attrs"), "was_deleted": F.col("is_deleted")}, bucket).where("cycle_no IS NOT NULL")
    ends = ends.withColumn("attrs", F.coalesce("attrs", "old")).where("attrs IS NOT NULL")
    changed = F.col("old").isNull() | ~F.col("attrs").eqNullSafe(F.col("old")) | (F.col("is_deleted") != F.col("was_deleted"))
    return ends.where(changed).select("cycle_no", *keys, "attrs.*", "is_deleted")


def feed_changes(landed: Landed) -> DataFrame:
    """Net changes of the stream dimensions."""
    spec = STREAM_SPECS[0]
    winners = page_winners(stage_long(change_entries(landed.feed_pages), STREAM_SPECS), spec, keep=MERGE_COLUMNS + data_cols(spec))
    found = net_changes(winners, stored_long({"user": landed.user_dim}, STREAM_SPECS), merge_keys_long(spec), data_cols(spec), stream_step())
    return found.select("cycle_no", "table_name", "customer_id", F.col("k0").alias("entity_id"), F.col("d0").alias("name"),
                        F.lit(None).cast("bigint").alias("parent_id"), "is_deleted")


def catalogue_changes(landed: Landed) -> DataFrame:
    """Net changes of the catalogue dimensions; global ones have customer 0."""
    parts = []
    for spec in CATALOGUE_SPECS:
        winners = catalogue_winners(landed.tenant_pulls if spec.per_tenant else landed.catalogue_pulls, spec)
        found = net_changes(winners, None, spec.merge_keys, spec.data_names, catalogue_step())
        parent = F.col(spec.data_names[1]) if len(spec.data) > 1 else F.lit(None)
        parts.append(found.select("cycle_no", F.lit(spec.table).alias("table_name"), (F.col("customer_id") if spec.scoped else F.lit(0)).cast("bigint").alias("customer_id"),
                                  F.col(spec.key_names[0]).alias("entity_id"), "name", parent.cast("bigint").alias("parent_id"), "is_deleted"))
    return reduce(DataFrame.unionByName, parts)


def dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the net changes of all ten dimensions by cycle; each phase commits all of its changes together."""
    landed, lake = Landed(spark, root), new_lake(spark, "changes")
    for batch, (phase, changes) in enumerate((("stream", feed_changes(landed)), ("catalogue", catalogue_changes(landed))), 1):
        lake.write_append(batch, "dimension_changes", changes, ["cycle_no", "table_name"])
        lake.commit(batch, phase, ["dimension_changes"])
    return lake.read_appended("dimension_changes", CHANGES_SCHEMA)
