"""One live capture cycle against the upstream API: pull, land, then apply.

Pulled responses are landed first (Parquet, one folder per cycle) and every
step after that reads the landed pages, so a retried task that happened to
see a longer page cannot change what the cycle applies. Stream phase:
registry pages from the saved registry offset, the pairs whose head moved
past their saved offset, their change pages, then one atomic stream batch.
Catalogue phase: the revision gate decides whether the global types are
pulled (as deltas from their cursors), every known pair gets a tenant
snapshot, then one atomic catalogue batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.operators import progress as prog
from cdcweave.operators.shred import registry_entries
from cdcweave.plans import catalogue as cat
from cdcweave.plans.jobs import (
    CATALOGUE_CURSOR_SCHEMA,
    REGISTRY_CURSOR_SCHEMA,
    REVISION_SCHEMA,
    catalogue_batch,
    stream_batch,
)
from cdcweave.plans.lake import Lake
from cdcweave.sources import upstream
from cdcweave.sources.landed import LANDED_SCHEMAS
from cdcweave.specs import CATALOGUE_CONTEXT, CATALOGUE_SPECS, STREAM_SPECS, TableSpec


@dataclass
class PriorState:
    """Lake state from before this lake took over (empty when starting fresh)."""

    change_cursor: DataFrame
    change_audit: DataFrame
    user_dim: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> PriorState:
        return cls(*(spark.createDataFrame([], LANDED_SCHEMAS[n]) for n in ("change_cursor", "change_audit", "user_dim")))


def next_cycle(lake: Lake) -> int:
    """The number for the next poll cycle: behind all cycles whose changes the lake holds, as later changes must count as later."""
    return 1 + max((commit["metrics"].get("last_cycle", 0) for commit in lake.commits()), default=0)


def _land(lake: Lake, kind: str, cycle_no: int, df: DataFrame) -> DataFrame:
    path = f"{lake.base}/landing/{kind}/cycle={cycle_no}"
    df.write.mode("overwrite").parquet(path)
    return lake.spark.read.schema(LANDED_SCHEMAS[kind]).parquet(path)


def live_cycle(lake: Lake, prior: PriorState, base_url: str, cycle_no: int,
               get: upstream.Getter | None = None, api_path: str = upstream.API_PATH,
               max_pages: int = upstream.MAX_PAGES, specs: tuple[TableSpec, ...] = STREAM_SPECS,
               payload_fields: tuple[str, str] = ("machine", "human")) -> dict[str, bool]:
    """Run both phases of one poll cycle; returns which phases committed.

    The change feed keeps the tables ``specs``, from entries that carry their payloads in
    ``payload_fields`` (see ``jobs.stream_batch``).

    When a pair's pull stops at ``max_pages`` with more pages waiting, the
    registry offset is held, so the next cycle lists that pair again and
    keeps draining it instead of waiting for the pair to advance upstream.
    """
    spark = lake.spark
    reg_state = lake.read_snapshot("registry_cursor", REGISTRY_CURSOR_SCHEMA)
    reg_offset = 1
    if reg_state is not None:
        row = reg_state.first()
        reg_offset = max(1, int(row[0])) if row and row[0] is not None else 1
    registry = _land(lake, "registry_pages",
                     cycle_no, upstream.pull_registry(spark, base_url, reg_offset, cycle_no, get, api_path))

    heads = prog.registry_heads(registry_entries(registry))
    cursor = lake.read_snapshot("change_cursor", LANDED_SCHEMAS["change_cursor"], prior.change_cursor)
    saved = cursor.groupBy("customer_id", "tenant_id").agg(F.max("next_change_offset").alias("saved"))
    pending = (heads.join(saved, ["customer_id", "tenant_id"], "left")
               .select("customer_id", "tenant_id", "pair_order", "head",
                       F.coalesce("saved", F.lit(1).cast("bigint")).alias("from_offset"))
               .where(F.col("head") >= F.col("from_offset")))
    feed = _land(lake, "feed_pages", cycle_no,
                 upstream.pull_changes(pending, base_url, cycle_no, get, api_path, max_pages=max_pages))
    capped = feed.where((F.col("page_no") == max_pages - 1) & (F.col("status") == 200)
                        & (F.get_json_object("body", "$.hasMore") == "true"))
    stream_done = stream_batch(lake, lake.last_batch() + 1, prior, feed, registry,
                               hold_registry=not capped.isEmpty(), specs=specs, payload_fields=payload_fields)

    gate = cat.revision_per_cycle(registry).first()
    revision = gate["revision"] if gate else None
    stored = lake.read_snapshot("catalogue_revision", REVISION_SCHEMA)
    stored_rev = stored.first()[0] if stored is not None and stored.first() is not None else None
    gate_open = revision is None or stored_rev is None or revision != stored_rev
    cursors = lake.read_snapshot("catalogue_cursor", CATALOGUE_CURSOR_SCHEMA,
                                 spark.createDataFrame([], CATALOGUE_CURSOR_SCHEMA))
    global_types = [s.object_type for s in CATALOGUE_SPECS if not s.per_tenant]
    requests = upstream.catalogue_requests_for(cursors, global_types, gate_open, revision)
    pulls = _land(lake, "catalogue_pulls", cycle_no,
                  upstream.pull_catalogue(requests, base_url, cycle_no, CATALOGUE_CONTEXT, get, api_path))
    known = lake.read_snapshot("change_cursor", LANDED_SCHEMAS["change_cursor"], prior.change_cursor)
    tenants = _land(lake, "tenant_pulls", cycle_no,
                    upstream.pull_tenants(known.select("customer_id", "tenant_id").distinct(), base_url, cycle_no,
                                          get, api_path))
    catalogue_done = catalogue_batch(lake, lake.last_batch() + 1, pulls, tenants, registry)
    return {"stream": stream_done, "catalogue": catalogue_done}
