"""Shred landed JSON responses into typed rows.

Each landed page is parsed once with ``from_json`` into a struct whose
entry fields are all text; nested payload objects stay raw JSON text, so
their key order and big integer ids survive untouched. Everything here is
a narrow (map-only) transformation: no shuffle, whole-stage codegen around
the parser, and only the fields a consumer selects are extracted.

Repeated copies of a landed page share its ``fetch_id``. Shredding does not
drop them; consumers deduplicate on their own narrow projection, which
keeps the wide payload columns out of any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions.parse import SIGNED_DIGITS, iso_instant, parse_int, parse_plain_id

#: Envelope fields of a change entry, all read as text.
ENTRY_FIELDS = ("id", "entityType", "action", "entityId", "activationId", "txnId",
                "changedAt", "changedBy", "machine", "human")


def change_page_schema(payload_field: str = "machine", display_field: str = "human") -> str:
    """Schema of a change page whose entries carry their payloads in the named fields."""
    fields = (*ENTRY_FIELDS[:-2], payload_field, display_field)
    return "struct<entries: array<struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">>, nextOffset: string, hasMore: string>"


CHANGE_PAGE_SCHEMA = change_page_schema()

REGISTRY_PAGE_SCHEMA = (
    "struct<entries: array<struct<seq: string, customerId: string, tenantId: string, "
    "lastChangeId: string>>, nextOffset: string, hasMore: string, "
    "globalCatalog: struct<schemaRevision: string>>"
)

#: Id field of each global catalogue object type, and its parent id field.
CATALOGUE_ID_FIELD = {
    "providercatalogue": "providerCatalogueId",
    "modelcatalogue": "modelCatalogueId",
    "mcpservercatalogue": "mcpServerCatalogueId",
    "mcptoolcatalogue": "mcpToolCatalogueId",
}
CATALOGUE_PARENT_FIELD = {
    "modelcatalogue": "providerCatalogueId",
    "mcptoolcatalogue": "mcpServerCatalogueId",
}

PAGE_COLUMNS = ["fetch_id", "cycle_no", "customer_id", "tenant_id", "pair_order", "page_no",
                "start_offset", "fetched_at"]


def entries_in(page: Column, body: Column, schema: str) -> Column:
    """The entries of a parsed page, one per element of its list.

    The typed parse gives up on a list with an element that is no object. Then each
    element is parsed by itself: that one becomes NULL, and the others are kept.
    """
    element = schema[schema.index("array<") + 6:schema.index(">>") + 1]
    one_by_one = F.transform(F.from_json(F.get_json_object(body, "$.entries"), "array<string>"), lambda text: F.from_json(text, element))
    return F.coalesce(page.getField("entries"), one_by_one)


#: Most copied fetch ids broadcast when separating copies from single pages.
COPIED_IDS_BROADCAST_LIMIT = 1_000_000


def distinct_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per landed page: copies share a ``fetch_id``.

    The copied ids are found by an aggregate over the id column alone. When
    there are few enough to broadcast, single pages pass through without a
    shuffle and only the copies are deduplicated (an aggregate with map-side
    partial aggregation, so a page landed very many times collapses before
    its shuffle). Otherwise all pages are deduplicated that way.
    """
    copied = feed_pages.groupBy("fetch_id").count().where(F.col("count") > 1).select("fetch_id")
    if copied.count() > COPIED_IDS_BROADCAST_LIMIT:
        return feed_pages.dropDuplicates(["fetch_id"])
    ids = F.broadcast(copied)
    singles = feed_pages.join(ids, "fetch_id", "left_anti")
    copies = feed_pages.join(ids, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return singles.unionByName(copies)


def spread_pages(pages: DataFrame) -> DataFrame:
    """Spread pages over all cores when the scan yields fewer splits than there are cores.

    JSON parsing dominates shredding. A few large landed files can give fewer
    input splits than cores; then a round-robin repartition of the raw pages
    (deterministic on retry) lets every core parse. On a large table the
    scan already has far more splits than cores and this is a no-op.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def parse_pages(feed_pages: DataFrame, payload_field: str = "machine", display_field: str = "human",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every page body once: page columns, ``keep``, ``status``, ``body_blank`` and the parsed ``page``.

    Entries carry their payloads in the fields named. The raw body is not kept; for
    text that is not a JSON object the parser keeps it as ``page._corrupt_record``.

    Validation (:func:`problems_of_parsed`), offsets (:func:`next_offsets_of_parsed`)
    and entries (:func:`entries_of_parsed`) all derive from this frame, so a
    job that needs all three can persist it and parse each body once. A job that keeps
    typed entries anyway has enough in :func:`parse_paging` for the other two.
    """
    pages = spread_pages(feed_pages)
    blank = F.col("body").isNull() | (F.trim(F.col("body")) == "")
    schema = change_page_schema(payload_field, display_field)
    # With a field for corrupt records, one parse yields entries, paging fields and validity.
    page = F.from_json(F.col("body"), schema[:-1] + ", _corrupt_record: string>", {"columnNameOfCorruptRecord": "_corrupt_record"})
    # A step of its own: written out in place of each use of ``page``, the parse would run once per use.
    parsed = pages.select(*PAGE_COLUMNS, *keep, "status", "body", blank.alias("body_blank"), page.alias("page"))
    entries = entries_in(F.col("page"), F.col("body"), schema)
    return parsed.select(*PAGE_COLUMNS, *keep, "status", "body_blank", F.col("page").withField("entries", entries).alias("page"))


def parse_paging(feed_pages: DataFrame) -> DataFrame:
    """As :func:`parse_pages`, but of each page only what validation and offsets need.

    The entries are passed over, so the result is small however large the bodies are. It
    can be persisted beside the entries without holding their payloads a second time.
    """
    blank = F.col("body").isNull() | (F.trim(F.col("body")) == "")
    page = F.from_json(F.col("body"), "struct<nextOffset: string, _corrupt_record: string>", {"columnNameOfCorruptRecord": "_corrupt_record"})
    return spread_pages(feed_pages).select(*PAGE_COLUMNS, "status", blank.alias("body_blank"), page.alias("page"))


def entries_of_parsed(parsed: DataFrame, payload_field: str = "machine", display_field: str = "human") -> DataFrame:
    """Shredded entries (as :func:`shred_entries`) of pages parsed with the same payload fields."""
    exploded = (parsed.where(F.col("status") == 200)
                .select(*PAGE_COLUMNS, F.posexplode_outer(F.col("page.entries")).alias("position", "e"))
                .where(F.col("position").isNotNull()))
    given = (*ENTRY_FIELDS[:-2], payload_field, display_field)
    return exploded.select(*PAGE_COLUMNS, F.col("position").cast("int").alias("position"),
                           *[F.col("e").getField(f).alias(f"e_{name}") for f, name in zip(given, ENTRY_FIELDS)])


def next_offsets_of_parsed(parsed: DataFrame) -> DataFrame:
    """Page columns, ``status`` and ``next_offset`` (200 pages: nextOffset, else the requested offset; others: NULL)."""
    nxt = F.col("page.nextOffset")
    return parsed.select(
        *PAGE_COLUMNS, "status",
        F.when(F.col("status") == 200, F.coalesce(parse_int(nxt, "bigint"), F.col("start_offset")))
        .alias("next_offset"))


def page_problem(page: Column, blank: Column) -> Column:
    """Why a page parsed with a corrupt-record field is unusable, else NULL (see :func:`page_problems`).

    Only text that is no JSON object is looked at again, for being valid JSON at all.
    """
    corrupt, after = page.getField("_corrupt_record"), page.getField("nextOffset")
    invalid_json = F.when(corrupt.isNotNull(), F.get_json_object(corrupt, "$").isNull()).otherwise(F.lit(False))
    filled = (F.col("status") == 200) & ~blank
    return (F.when(~F.col("status").isin(200, 410), F.lit("bad_status"))
            .when(filled & invalid_json, F.lit("bad_body"))
            .when(filled & after.isNotNull() & ~after.rlike(SIGNED_DIGITS), F.lit("bad_next")))


def problems_of_parsed(parsed: DataFrame) -> DataFrame:
    """Unusable pages among parsed pages (see :func:`page_problems`)."""
    reason = page_problem(F.col("page"), F.col("body_blank"))
    return (parsed.select("fetch_id", "cycle_no", "customer_id", "tenant_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def shred_entries(feed_pages: DataFrame) -> DataFrame:
    """One row per entry of every status-200 page, with the page's context.

    Columns: the page columns, ``position`` (0-based) and the raw envelope
    fields ``e_<field>`` as text. Copies of a page give copies of its rows.
    """
    pages = spread_pages(feed_pages.where(F.col("status") == 200)).select(
        *PAGE_COLUMNS, "body", F.from_json("body", CHANGE_PAGE_SCHEMA).alias("page"))
    entries = entries_in(F.col("page"), F.col("body"), CHANGE_PAGE_SCHEMA)
    # The outer explode keeps Catalyst from inferring a second parse of the body
    # as a non-empty filter; empty pages are dropped right after.
    exploded = (pages.select(*PAGE_COLUMNS, F.posexplode_outer(entries).alias("position", "e"))
                .where(F.col("position").isNotNull()))
    return exploded.select(
        *PAGE_COLUMNS,
        F.col("position").cast("int").alias("position"),
        *[F.col("e").getField(f).alias(f"e_{f}") for f in ENTRY_FIELDS],
    )


def typed_entries(raw: DataFrame) -> DataFrame:
    """Type the envelope of shredded entries (strict ids, ISO instants)."""
    return raw.select(
        *PAGE_COLUMNS,
        "position",
        parse_plain_id(F.col("e_id")).alias("change_id"),
        F.col("e_entityType").alias("entity_type"),
        F.col("e_action").alias("action"),
        parse_plain_id(F.col("e_entityId")).alias("entity_id"),
        parse_plain_id(F.col("e_activationId")).alias("activation_id"),
        parse_plain_id(F.col("e_txnId")).alias("txn_id"),
        iso_instant(F.col("e_changedAt")).alias("changed_at"),
        parse_plain_id(F.col("e_changedBy")).alias("changed_by"),
        F.col("e_machine").alias("payload"),
        F.col("e_human").alias("display_payload"),
    )


def shred_changes(feed_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed change entries of the (distinct) landed pages; see :func:`typed_entries`."""
    pages = distinct_pages(feed_pages) if dedupe else feed_pages
    return typed_entries(shred_entries(pages))


SHRED_CHANGES_COLUMNS = ["fetch_id", "position", "customer_id", "tenant_id", "change_id",
                         "entity_type", "action", "entity_id", "activation_id", "txn_id",
                         "changed_at", "changed_by", "payload", "display_payload"]


def page_metadata(feed_pages: DataFrame) -> DataFrame:
    """Paging fields of every distinct status-200 page.

    ``next_offset`` defaults to the requested offset and ``has_more`` to
    false; a NULL or blank body reads as ``{}``.
    """
    pages = distinct_pages(feed_pages.where(F.col("status") == 200))
    parsed = pages.select(
        "fetch_id", "cycle_no", "customer_id", "tenant_id", "pair_order", "page_no", "start_offset",
        F.from_json(F.col("body"), "struct<entries: array<string>, nextOffset: string, hasMore: string>")
        .alias("p"))
    next_offset = F.coalesce(parse_int(F.col("p.nextOffset"), "bigint"), F.col("start_offset"))
    return parsed.select(
        "fetch_id", "cycle_no", "customer_id", "tenant_id", "pair_order", "page_no", "start_offset",
        next_offset.alias("next_offset"),
        F.coalesce(F.col("p.hasMore") == "true", F.lit(False)).alias("has_more"),
        F.coalesce(F.size(F.col("p.entries")), F.lit(0)).cast("int").alias("entries"),
        (next_offset > F.col("start_offset")).alias("progressed"),
    )


def page_validation(feed_pages: DataFrame) -> DataFrame:
    """Unusable distinct landed pages, with the reason a cycle holding one must fail."""
    return page_problems(distinct_pages(feed_pages))


def page_problems(pages: DataFrame) -> DataFrame:
    """Unusable pages among ``pages`` (copies included), with the reason.

    ``bad_status``: neither 200 nor 410. ``bad_body``: a non-blank body that
    is not valid JSON. ``bad_next``: ``nextOffset`` present but not an
    integer. A NULL or blank body reads as ``{}``.
    """
    blank = F.col("body").isNull() | (F.trim(F.col("body")) == "")
    p = F.from_json(F.col("body"), "struct<nextOffset: string, _corrupt_record: string>",
                    {"columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = pages.select("fetch_id", "cycle_no", "customer_id", "tenant_id", "status", blank.alias("blank"), p.alias("p"))
    reason = page_problem(F.col("p"), F.col("blank"))
    return (parsed.select("fetch_id", "cycle_no", "customer_id", "tenant_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def registry_entries(registry_pages: DataFrame) -> DataFrame:
    """Typed registry rows; rows without a customer or tenant are dropped, a missing head is 0."""
    parsed = registry_pages.select(
        "fetch_id", "cycle_no", "start_offset",
        F.posexplode_outer(entries_in(F.from_json(F.col("body"), REGISTRY_PAGE_SCHEMA), F.col("body"), REGISTRY_PAGE_SCHEMA))
        .alias("position", "e")).where(F.col("position").isNotNull())
    typed = parsed.select(
        "fetch_id", "cycle_no",
        parse_plain_id(F.col("e.seq")).alias("seq"),
        parse_plain_id(F.col("e.customerId")).alias("customer_id"),
        parse_plain_id(F.col("e.tenantId")).alias("tenant_id"),
        F.coalesce(parse_plain_id(F.col("e.lastChangeId")), F.lit(0).cast("bigint")).alias("last_change_id"),
        "start_offset", F.col("position").cast("int").alias("position"),
    )
    return typed.where(F.col("customer_id").isNotNull() & F.col("tenant_id").isNotNull())


def registry_page_metadata(registry_pages: DataFrame) -> DataFrame:
    """Per registry page: next offset (default: requested), has_more, revision, raw row count."""
    p = F.from_json(F.col("body"), REGISTRY_PAGE_SCHEMA)
    return registry_pages.select(
        "fetch_id", "cycle_no", "start_offset", "fetched_at",
        F.coalesce(parse_int(p.getField("nextOffset"), "bigint"), F.col("start_offset")).alias("next_offset"),
        F.coalesce(p.getField("hasMore") == "true", F.lit(False)).alias("has_more"),
        parse_int(p.getField("globalCatalog").getField("schemaRevision"), "bigint").alias("schema_revision"),
    )


def catalogue_values(pulls: DataFrame, context_cols: list[str]) -> DataFrame:
    """One row per value of each JSON-object body, in body order; map keys are ignored.

    ``context_cols`` are carried from the pull row (e.g. ``customer_id`` for
    per-tenant snapshots). An empty body ``{}`` gives no rows.
    """
    return pulls.select(
        *context_cols,
        F.posexplode_outer(F.from_json(F.col("body"), "map<string, string>")).alias("position", "map_key", "value"),
    ).where(F.col("position").isNotNull()).select(*context_cols, F.col("position").cast("int").alias("position"), "value")


def body_value_count(body: Column) -> Column:
    """Number of values in a JSON-object body (0 for ``{}``, NULL, or a non-object)."""
    return F.coalesce(F.size(F.from_json(body, "map<string, string>")), F.lit(0))


def catalogue_entities(catalogue_pulls: DataFrame) -> DataFrame:
    """Typed global catalogue entities, one per body value, with id and parent parsed by type."""
    vals = catalogue_values(catalogue_pulls, ["pull_id", "cycle_no", "fetched_at", "object_type"])
    fields = sorted(set(CATALOGUE_ID_FIELD.values()) | {"name", "isDeleted"})
    s = F.from_json(F.col("value"), "struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">")
    vals = vals.withColumn("v", s)

    def by_type(mapping: dict[str, str]) -> Column:
        expr = None
        for ot, fld in mapping.items():
            cond = F.col("object_type") == ot
            val = parse_plain_id(F.col("v").getField(fld))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr

    return vals.select(
        "pull_id", "position", "object_type",
        by_type(CATALOGUE_ID_FIELD).alias("entity_id"),
        F.col("v.name").alias("name"),
        by_type(CATALOGUE_PARENT_FIELD).alias("parent_id"),
        (F.col("v.isDeleted") == "true").alias("is_deleted_raw"),
    ).select("pull_id", "position", "object_type", "entity_id", "name", "parent_id",
             F.coalesce(F.col("is_deleted_raw"), F.lit(False)).alias("is_deleted"))


def payload_map(payload: Column) -> Column:
    """Parse a machine payload once into its fields, all as text.

    A field given twice counts with its first value, which is what a lookup in the map returns.
    """
    return F.from_json(payload, "map<string, string>")
