"""Catalogue capture: global snapshots and deltas, per-pair tenant snapshots, cursors and revision.

Each catalogue body is a JSON object ``id -> entity``; its keys are
ignored and every value is one entity, in body order. Within one body the
later entity with a key wins; across pulls the order is
``(cycle_no, fetched_at, pull_id)``. The merge is the same fold as the
change feed: tombstones flag live rows and keep their attributes,
upserts insert, overwrite or revive, and absence never deletes.

Each object type is processed on its own; its filter on ``object_type``
reaches the Parquet scan, so only that type's bodies are read and parsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcweave.functions.parse import iso_instant
from cdcweave.operators.merge import (
    DELETED,
    INSERTED,
    REVIVED,
    UNCHANGED,
    UPDATED,
    classify_poison,
    collapse,
    fold,
    replay,
)
from cdcweave.operators.shred import body_value_count, catalogue_values, registry_page_metadata
from cdcweave.operators.staging import stage_catalogue
from cdcweave.specs import CATALOGUE_SPECS, TableSpec, spec_by_table

#: Cursor overlap: deltas re-read this much before the last pull, so late commits upstream are not missed.
CURSOR_OVERLAP_SECONDS = 60


def catalogue_step() -> Column:
    return F.struct("cycle_no", "fetched_at", "pull_id")


def _context(spec: TableSpec) -> list[str]:
    return ["pull_id", "cycle_no", "fetched_at"] + (["customer_id"] if spec.scoped else [])


def catalogue_winners(pulls: DataFrame, spec: TableSpec) -> DataFrame:
    """Per pull and key, the last entity in the body that has a key, with ``reject_reason``.

    ``pulls`` are catalogue_pulls rows (filtered to the spec's object type
    here) or, for per-tenant specs, tenant_pulls rows.
    """
    if not spec.per_tenant:
        pulls = pulls.where(F.col("object_type") == spec.object_type)
    ctx = _context(spec)
    staged = stage_catalogue(catalogue_values(pulls, ctx), spec, ctx)
    keyed = staged
    for k in spec.key_names:
        keyed = keyed.where(F.col(k).isNotNull())
    unit = ["pull_id"] + (["customer_id"] if spec.scoped else [])
    winners = collapse(keyed, unit, spec.key_names, F.col("position"))
    return classify_poison(winners, spec.key_names, spec.data_names, check_action=False)


def catalogue_rejects(pulls: DataFrame, tenant_pulls: DataFrame, specs: tuple[TableSpec, ...] = CATALOGUE_SPECS) -> DataFrame:
    """Every pulled entity that cannot be merged, with the declared columns it lacks.

    Tombstones need no attributes and are left out. An entity counts even if a later
    one of the same body has its key.
    """
    parts = []
    for spec in specs:
        source = tenant_pulls if spec.per_tenant else pulls.where(F.col("object_type") == spec.object_type)
        staged = stage_catalogue(catalogue_values(source, _context(spec)), spec, _context(spec))
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in spec.key_names + spec.data_names]))
        parts.append(staged.where(~F.col("is_tombstone")).select(
            F.lit(spec.object_type).alias("object_type"), "pull_id", "position", "cycle_no",
            F.col(spec.key_names[0]).alias("entity_id"), missing.alias("missing")).where(F.size("missing") > 0))
    return reduce(DataFrame.unionByName, parts)


def capture_catalogue(pulls: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """One catalogue dimension after applying every pull on top of ``stored`` (empty if None)."""
    good = catalogue_winners(pulls, spec).where(F.col("reject_reason").isNull())
    return fold(good.withColumn("_step", catalogue_step()), stored, spec.merge_keys, spec.data_names,
                F.col("_step"))


def replay_catalogue(pulls: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """Every applied catalogue entity with the transition it made."""
    good = catalogue_winners(pulls, spec).where(F.col("reject_reason").isNull())
    return replay(good.withColumn("_step", catalogue_step()), stored, spec.merge_keys, spec.data_names,
                  F.col("_step"), carry=["pull_id", "cycle_no"])


def snapshot_diff(catalogue_pulls: DataFrame, specs=CATALOGUE_SPECS) -> DataFrame:
    """What each global pull did to each entity it carried (inserted/updated/revived/deleted/unchanged)."""
    parts = []
    for spec in specs:
        if spec.per_tenant:
            continue
        r = replay_catalogue(catalogue_pulls, spec)
        parts.append(r.select("pull_id", F.lit(spec.object_type).alias("object_type"),
                              F.col(spec.key_names[0]).alias("entity_id"), "change"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tenant_snapshot_changes(tenant_pulls: DataFrame) -> DataFrame:
    """Tenant renames, deletions, revivals and inserts seen in per-pair snapshots."""
    spec = spec_by_table(CATALOGUE_SPECS, "tenant")
    r = replay_catalogue(tenant_pulls, spec)
    label = (F.when(F.col("change") == INSERTED, "inserted").when(F.col("change") == UPDATED, "renamed")
             .when(F.col("change") == REVIVED, "revived").when(F.col("change") == DELETED, "deleted"))
    return r.where(F.col("change") != UNCHANGED).select(
        "pull_id", "cycle_no", "customer_id", "tenant_id", label.alias("change"),
        F.when(F.col("is_tombstone"), F.col("prev_name")).otherwise(F.col("name")).alias("name"))


def cursor_commit(catalogue_pulls: DataFrame) -> DataFrame:
    """Saved delta cursor per object type: the latest non-empty pull minus the overlap."""
    nonempty = catalogue_pulls.where(body_value_count(F.col("body")) > 0)
    return nonempty.groupBy("object_type").agg(
        F.max(F.col("fetched_at") - F.expr(f"INTERVAL {CURSOR_OVERLAP_SECONDS} SECONDS"))
        .alias("next_updated_since"))


def catalogue_requests(catalogue_pulls: DataFrame) -> DataFrame:
    """Whether each pull asked for the snapshot or delta window its type's cursor called for."""
    w = (Window.partitionBy("object_type").orderBy("cycle_no", "fetched_at", "pull_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    moved = F.when(body_value_count(F.col("body")) > 0,
                   F.col("fetched_at") - F.expr(f"INTERVAL {CURSOR_OVERLAP_SECONDS} SECONDS"))
    p = catalogue_pulls.select("pull_id", "object_type", "cycle_no", "fetched_at", "updated_since",
                               moved.alias("moved"))
    p = p.withColumn("expected_since", F.max("moved").over(w))
    sent = iso_instant(F.col("updated_since"))
    matches = F.coalesce(sent == F.col("expected_since"), F.lit(False)) | (
        sent.isNull() & F.col("expected_since").isNull())
    return p.select("pull_id", "object_type", "expected_since", matches.alias("matches"))


def revision_per_cycle(registry_pages: DataFrame) -> DataFrame:
    """Per registry cycle: the last non-NULL announced revision by page offset."""
    meta = registry_page_metadata(registry_pages)
    return meta.groupBy("cycle_no").agg(F.max_by("schema_revision", F.when(
        F.col("schema_revision").isNotNull(), F.col("start_offset"))).alias("revision"))


def revision_gate(registry_pages: DataFrame) -> DataFrame:
    """Per cycle: the announced revision, the one stored before, and whether the gate opens.

    The per-cycle table has one row per poll cycle (it grows with time, not
    with data), so the running "stored before" is a small unpartitioned window.
    """
    per = revision_per_cycle(registry_pages)
    w = Window.orderBy("cycle_no").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("stored_before", F.last("revision", ignorenulls=True).over(w))
    gate = (F.col("revision").isNull() | F.col("stored_before").isNull()
            | (F.col("revision") != F.col("stored_before")))
    return per.select("cycle_no", "revision", "stored_before", gate.alias("gate_open"))


def revision_commit(registry_pages: DataFrame) -> DataFrame:
    """The catalogue revision stored after the landed cycles (one row, NULL if never announced)."""
    meta = registry_page_metadata(registry_pages)
    return meta.agg(F.max_by("schema_revision", F.when(F.col("schema_revision").isNotNull(),
                                                       F.struct("cycle_no", "start_offset")))
                    .alias("schema_revision"))


def orphans(children: DataFrame, parents: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Live children whose parent is missing (``missing``) or only deleted (``deleted``)."""
    p = parents.select(F.col(parent_key).alias("_pk"), F.col("is_deleted").alias("_pdel"))
    live = children.where(~F.col("is_deleted"))
    j = live.join(p, live[parent_key] == p["_pk"], "left")
    reason = F.when(F.col("_pk").isNull(), "missing").when(F.col("_pdel"), "deleted")
    return j.select(child_key, parent_key, reason.alias("reason")).where(F.col("reason").isNotNull())


def model_provider_view(models: DataFrame, providers: DataFrame) -> DataFrame:
    """Models with their provider's name and flags, deleted rows included."""
    p = providers.select(F.col("provider_id").alias("_pid"), F.col("name").alias("provider_name"),
                         F.col("is_deleted").alias("provider_deleted"))
    j = models.join(p, models["provider_id"] == p["_pid"], "left")
    return j.select("model_id", F.col("name").alias("model_name"), "provider_id", "provider_name",
                    "provider_deleted", F.col("is_deleted").alias("model_deleted"))
