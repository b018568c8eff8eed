"""Operational reports over the landed change feed.

All of them start from typed entries. "Each change once" reports keep the
first occurrence of every ``(customer_id, tenant_id, change_id)`` in apply
order (a partial ``min_by`` aggregate). Counts over "distinct pages"
deduplicate the narrow ``(fetch_id, position)`` projection they need,
never the wide payloads. Distinct counts that only need to be close use
HyperLogLog++ (``approx_count_distinct``) and quantiles use
``percentile_approx``; both merge partial sketches map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcweave.operators.audit import AUDIT_KEY, first_occurrence
from cdcweave.operators.scan import max_before, next_value, row_number, top_k

#: Change ids per scan bucket in the per-pair scans.
ID_BUCKET = 4096
#: Hash buckets per customer in the top-k reports.
TOP_K_BUCKETS = 64

#: Quiet time that ends an author's work session.
SESSION_GAP = "30 minutes"


def first_changes(entries: DataFrame, columns: list[str]) -> DataFrame:
    """First occurrence of each numeric change id per pair, with ``columns``."""
    return first_occurrence(entries.where(F.col("change_id").isNotNull()), AUDIT_KEY,
                            list(dict.fromkeys(AUDIT_KEY + columns)))


def distinct_entries(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Entries of distinct pages, narrowed to ``columns`` (copies of a page collapse)."""
    cols = list(dict.fromkeys(["fetch_id", "position"] + columns))
    return entries.select(*cols).dropDuplicates(["fetch_id", "position"])


def changes_per_customer_day(entries: DataFrame) -> DataFrame:
    f = first_changes(entries, ["changed_at", "entity_type", "action", "entity_id"])
    return f.groupBy("customer_id", F.to_date("changed_at").alias("day"), "entity_type", "action").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("entity_id").alias("entities"))


def pair_skew_report(entries: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Entry volume per pair, its share of all entries and its rank (hot tenants first).

    Pairs are ranked within buckets of equal volume and neighbouring customers,
    behind the pairs of all buckets before; the total is one scalar aggregate.
    """
    e = distinct_entries(entries, ["customer_id", "tenant_id"]).groupBy("customer_id", "tenant_id").agg(
        F.count(F.lit(1)).alias("entries"))
    pages = feed_pages.groupBy("customer_id", "tenant_id").agg(F.count_distinct("fetch_id").alias("pages"))
    j = e.join(pages, ["customer_id", "tenant_id"], "left")
    total = e.agg(F.sum("entries")).first()[0] or 0
    bucket = F.struct((-F.col("entries")).alias("volume"), F.floor(F.col("customer_id") / 1024).alias("customers"))
    ranked = row_number(j, [], [F.desc("entries"), F.asc("customer_id"), F.asc("tenant_id")], bucket, out="rank")
    return ranked.select("customer_id", "tenant_id", "entries", "pages",
                         (F.col("entries") / F.lit(float(total))).alias("share"), "rank")


def change_lag_quantiles(entries: DataFrame) -> DataFrame:
    lag = (F.unix_micros("fetched_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    e = distinct_entries(entries.where(F.col("changed_at").isNotNull() & F.col("entity_type").isNotNull()),
                         ["entity_type", "fetched_at", "changed_at"])
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    g = e.groupBy("entity_type").agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
    return g.select("entity_type", "entries", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95"), F.col("q")[2].cast("double").alias("p99"))


def distinct_entities_approx(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    e = entries.where(F.col("entity_type").isNotNull() & F.col("entity_id").isNotNull())
    return e.groupBy("customer_id", "cycle_no").agg(
        F.approx_count_distinct(F.struct("entity_type", "entity_id"), rsd).alias("entities"))


def daily_active_actors_approx(entries: DataFrame, rsd: float = 0.005) -> DataFrame:
    e = entries.where(F.col("changed_by").isNotNull() & F.col("changed_at").isNotNull())
    return e.groupBy(F.to_date("changed_at").alias("day")).agg(
        F.approx_count_distinct("changed_by", rsd).alias("actors"))


def top_actors(entries: DataFrame, k: int = 5) -> DataFrame:
    f = first_changes(entries.where(F.col("changed_by").isNotNull()), ["changed_by"])
    c = f.groupBy("customer_id", "changed_by").agg(F.count(F.lit(1)).alias("changes"))
    ranked = top_k(c, ["customer_id"], [F.desc("changes"), F.asc("changed_by")], k,
                   F.pmod(F.xxhash64("changed_by"), F.lit(TOP_K_BUCKETS)))
    return ranked.select(
        "customer_id", F.col("rank").cast("int"), "changed_by", "changes")


def entity_change_frequency(entries: DataFrame, k: int = 10) -> DataFrame:
    f = first_changes(entries.where(F.col("entity_type").isNotNull() & F.col("entity_id").isNotNull()),
                      ["entity_type", "entity_id"])
    c = f.groupBy("customer_id", "entity_type", "entity_id").agg(F.count(F.lit(1)).alias("changes"))
    ranked = top_k(c, ["customer_id"], [F.desc("changes"), F.asc("entity_type"), F.asc("entity_id")], k,
                   F.pmod(F.xxhash64("entity_type", "entity_id"), F.lit(TOP_K_BUCKETS)))
    return ranked.select(
        "customer_id", F.col("rank").cast("int"), "entity_type", "entity_id", "changes")


def actor_sessions(entries: DataFrame) -> DataFrame:
    """Work sessions per author: a new session starts after more than 30 minutes of quiet.

    Sessions are first cut within each author's UTC day (a window per
    author and day), then day sessions that are at most 30 minutes apart
    are merged by a second pass over sessions only, so one very active
    author is spread over as many tasks as it has days.
    """
    f = first_changes(entries.where(F.col("changed_by").isNotNull() & F.col("changed_at").isNotNull()),
                      ["changed_by", "changed_at"])
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    actor = ["customer_id", "changed_by"]

    def cut(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(start, end)
        prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
        new = F.when(prev_end.isNull() | (F.col(start) > prev_end + gap), 1).otherwise(0)
        return df.withColumn("_new", new).withColumn(
            "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    daily = cut(f.withColumn("_day", F.to_date("changed_at")), actor + ["_day"], "changed_at", "changed_at")
    day_sessions = daily.groupBy(*actor, "_day", "_session").agg(
        F.min("changed_at").alias("session_start"), F.max("changed_at").alias("session_end"),
        F.count(F.lit(1)).alias("changes"))
    merged = cut(day_sessions, actor, "session_start", "session_end")
    return merged.groupBy(*actor, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("changes").alias("changes")).select(*actor, "session_start", "session_end", "changes")


def out_of_order_entries(entries: DataFrame) -> DataFrame:
    f = first_changes(entries.where(F.col("changed_at").isNotNull()), ["changed_at"])
    p = max_before(f, ["customer_id", "tenant_id"], ["change_id"], "changed_at",
                   F.floor(F.col("change_id") / ID_BUCKET), out="prior_max")
    return p.where(F.col("changed_at") < F.col("prior_max")).select(
        "customer_id", "tenant_id", "change_id", "changed_at", "prior_max")


def canonical_json(text: F.Column) -> F.Column:
    """JSON text with keys sorted and spacing removed, for comparing parsed documents.

    Text that cannot be parsed that way, such as an object with a field given twice, stays as it is.
    """
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def duplicate_change_ids(entries: DataFrame) -> DataFrame:
    e = distinct_entries(entries.where(F.col("change_id").isNotNull()),
                         ["customer_id", "tenant_id", "change_id", "entity_type", "action", "entity_id",
                          "payload", "display_payload"])
    # Copies agree if their digests do; payloads stay out of the shuffle.
    content = F.to_json(F.struct("entity_type", "action", "entity_id", canonical_json(F.col("payload")).alias("payload"),
                                 canonical_json(F.col("display_payload")).alias("display_payload")))
    e = e.select("customer_id", "tenant_id", "change_id", F.sha2(content, 256).alias("content"))
    g = e.groupBy("customer_id", "tenant_id", "change_id").agg(
        F.count(F.lit(1)).alias("copies"), (F.min("content") == F.max("content")).alias("same_content"))
    return g.where(F.col("copies") > 1)


def payload_field_profile(entries: DataFrame) -> DataFrame:
    e = distinct_entries(entries.where(F.col("entity_type").isNotNull()), ["entity_type", "payload"])
    e = e.withColumn("keys", F.json_object_keys("payload")).where(F.col("keys").isNotNull())
    per_type = e.groupBy("entity_type").agg(F.count(F.lit(1)).alias("type_rows"))
    fields = e.select("entity_type", "fetch_id", "position",
                      F.explode(F.array_distinct("keys")).alias("field"))
    g = fields.groupBy("entity_type", "field").agg(F.count(F.lit(1)).alias("with_field"))
    return g.join(per_type, "entity_type").select(
        "entity_type", "field", "with_field", (F.col("with_field") / F.col("type_rows")).alias("share"))


def activation_types(entries: DataFrame) -> DataFrame:
    f = first_changes(entries.where(F.col("entity_type") == "ACTIVATION"), ["payload"])
    p = F.from_json("payload", "struct<modifiedTypes: array<variant>, isForced: string>")
    a = f.select(p.alias("p")).where(F.col("p.modifiedTypes").isNotNull())
    texts = F.transform("p.modifiedTypes", lambda item: F.when(F.schema_of_variant(item) == "STRING", F.try_variant_get(item, "$", "string")))
    ex = a.select(F.explode(F.array_distinct(texts)).alias("modified_type"),
                  F.coalesce(F.col("p.isForced") == "true", F.lit(False)).alias("forced"))
    return ex.where(F.col("modified_type").isNotNull()).groupBy("modified_type").agg(
        F.count(F.lit(1)).alias("activations"), F.count_if("forced").alias("forced"))


def audit_offset_gaps(audit_rows: DataFrame) -> DataFrame:
    ids = audit_rows.select("customer_id", "tenant_id", "change_id").where(
        F.col("change_id").isNotNull()).distinct()
    n = next_value(ids, ["customer_id", "tenant_id"], "change_id", F.floor(F.col("change_id") / ID_BUCKET),
                   out="next_id")
    return n.where(F.col("next_id") > F.col("change_id") + 1).select(
        "customer_id", "tenant_id", (F.col("change_id") + 1).alias("gap_start"),
        (F.col("next_id") - 1).alias("gap_end"))


def cycle_summary(reg_entries: DataFrame, registry_pages: DataFrame, offsets: DataFrame,
                  page_meta: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Per registry cycle: registry rows, pairs, pages, entries, 410s and whether it is idle.

    Pages and pairs count every distinct landed page whatever its status;
    a cycle is idle when no page holds an entry or moves an offset.
    """
    cycles = registry_pages.select("cycle_no").distinct()
    reg = reg_entries.groupBy("cycle_no").agg(F.count(F.lit(1)).alias("registry_rows"))
    pages = feed_pages.select("fetch_id", "cycle_no", "customer_id", "tenant_id", "status").dropDuplicates(
        ["fetch_id"]).groupBy("cycle_no").agg(
        F.count_distinct("customer_id", "tenant_id").alias("pairs"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == 410).alias("gone"))
    moved = offsets.groupBy("cycle_no").agg(F.max("progressed").alias("moved"))
    ents = page_meta.groupBy("cycle_no").agg(F.sum("entries").alias("entries"))
    j = (cycles.join(reg, "cycle_no", "left").join(pages, "cycle_no", "left").join(moved, "cycle_no", "left")
         .join(ents, "cycle_no", "left"))
    zero = F.lit(0).cast("bigint")
    entries = F.coalesce(F.col("entries").cast("bigint"), zero)
    idle = (entries == 0) & ~F.coalesce(F.col("moved"), F.lit(False))
    return j.select("cycle_no", F.coalesce("registry_rows", zero).alias("registry_rows"),
                    F.coalesce("pairs", zero).alias("pairs"), F.coalesce("pages", zero).alias("pages"),
                    entries.alias("entries"), F.coalesce("gone", zero).alias("gone"), idle.alias("idle"))
