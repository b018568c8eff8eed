"""The audit log: every well-formed change entry, routed or not, exactly once per pair and id.

An entry is well formed when its id is a plain integer and it names an
entity type and an action. New rows are deduplicated against themselves
(first occurrence in apply order wins) and anti-joined with the stored
audit on ``(customer_id, tenant_id, change_id)``. Both steps are keyed the
same way, so the dedup aggregate's output partitioning is reused by the
anti-join; only the stored audit's key columns are shuffled.

Where entries are kept (persisted), the few keys that came more than once or are in
the audit already are found first, from the key columns alone (``settled_keys``). All
other entries then go to the audit as they are, without a shuffle of their payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_KEY = ["customer_id", "tenant_id", "change_id"]
AUDIT_COLUMNS = ["change_id", "customer_id", "tenant_id", "entity_type", "entity_id", "action",
                 "activation_id", "txn_id", "changed_at", "changed_by", "payload", "display_payload"]


def entry_order() -> F.Column:
    """Apply order of entries: page order, then position within the page."""
    return F.struct("cycle_no", "pair_order", "page_no", "fetch_id", "position")


def is_well_formed() -> F.Column:
    return F.col("change_id").isNotNull() & F.col("entity_type").isNotNull() & F.col("action").isNotNull()


def envelope_rejects(entries: DataFrame) -> DataFrame:
    """Entries the audit cannot take, with a flag per failed envelope field.

    ``entries`` are typed entries of distinct pages (see ``shred.shred_changes``).
    Such entries are still merged into dimensions.
    """
    bad = entries.where(~is_well_formed())
    return bad.select(
        "fetch_id", "position", "customer_id", "tenant_id",
        F.col("change_id").isNull().alias("bad_id"),
        F.col("entity_type").isNull().alias("bad_type"),
        F.col("action").isNull().alias("bad_action"),
    )


def first_occurrence(entries: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the entry that comes first in apply order.

    A ``min_by`` aggregate with map-side partial aggregation, so a change id
    delivered a huge number of times is reduced before the shuffle.
    """
    others = [c for c in columns if c not in key]
    g = entries.groupBy(*key).agg(F.min_by(F.struct(*others), entry_order()).alias("w"))
    return g.select(*key, *[F.col("w").getField(c).alias(c) for c in others])


#: Most pairs whose lower bounds are broadcast when bounding the stored-audit lookup.
BOUNDS_BROADCAST_LIMIT = 1_000_000


def bounded_keys(stored: DataFrame, new_rows: DataFrame, bounded: bool = True) -> DataFrame:
    """Key columns of ``stored`` that could match ``new_rows``: same pair, change id at or above
    the pair's lowest new id. Exact for an anti-join on the key, and it spares shuffling history.

    The per-pair bounds (one row per pair in the batch) are broadcast when
    their count is within ``BOUNDS_BROADCAST_LIMIT``; otherwise they are joined
    by a shuffle.
    """
    keys = stored.select(*AUDIT_KEY)
    if not bounded:
        return keys
    bounds = new_rows.groupBy("customer_id", "tenant_id").agg(F.min("change_id").alias("_lo"))
    if bounds.count() <= BOUNDS_BROADCAST_LIMIT:
        bounds = F.broadcast(bounds)
    return keys.join(bounds, ["customer_id", "tenant_id"]).where(F.col("change_id") >= F.col("_lo")).drop("_lo")


def audit_append(entries: DataFrame, stored_audit: DataFrame | None, bounded: bool = False) -> DataFrame:
    """Rows to append to the audit: well-formed, first per key, not yet audited.

    ``entries`` are typed entries of all landed pages (copies of a page are
    harmless: they tie on the key and on the order). With ``bounded`` the
    stored audit is first narrowed to the batch's pairs and id ranges, which
    is what incremental batches against a long history want.
    """
    well = entries.where(is_well_formed())
    first = first_occurrence(well, AUDIT_KEY, AUDIT_COLUMNS)
    if stored_audit is not None:
        first = first.join(bounded_keys(stored_audit, well, bounded), AUDIT_KEY, "left_anti")
    return first.select(*AUDIT_COLUMNS)


#: Most keys sent to every task to tell entries that need a closer look from the others.
SETTLED_BROADCAST_LIMIT = 1_000_000


def settled_keys(entries: DataFrame, stored_audit: DataFrame | None) -> DataFrame:
    """Keys of well-formed entries that came more than once or are in the audit: the key columns, ``came`` (how often) and ``audited``."""
    well = entries.where(is_well_formed())
    keys = well.select(*AUDIT_KEY, F.lit(False).alias("stored"))
    if stored_audit is not None:
        keys = keys.unionByName(bounded_keys(stored_audit, well).withColumn("stored", F.lit(True)))
    found = keys.groupBy(*AUDIT_KEY).agg(F.count_if(~F.col("stored")).alias("came"), F.max("stored").alias("audited"))
    return found.where((F.col("came") > 1) | (F.col("audited") & (F.col("came") > 0)))


def unsettled_count(well_formed: int, settled: DataFrame) -> int:
    """How many rows :func:`unsettled` gives, from the number of well-formed entries and their :func:`settled_keys` alone."""
    known = settled.agg(F.coalesce(F.sum("came"), F.lit(0)).alias("came"), F.count_if(~F.col("audited")).alias("once")).first()
    return well_formed - known["came"] + known["once"]


def unsettled(entries: DataFrame, settled: DataFrame) -> DataFrame:
    """The rows of :func:`audit_append`, given the :func:`settled_keys` of the same entries."""
    well = entries.where(is_well_formed()).select(*AUDIT_COLUMNS, "cycle_no", "pair_order", "page_no", "fetch_id", "position")
    few = settled.count() <= SETTLED_BROADCAST_LIMIT

    def narrowed(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(*[F.col(name).alias(f"_{name}") for name in AUDIT_KEY])
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in AUDIT_KEY]
        return well.join(F.broadcast(keys) if few else keys, same, how)

    repeated = narrowed(settled.where(~F.col("audited")), "left_semi")
    return narrowed(settled, "left_anti").select(*AUDIT_COLUMNS).unionByName(first_occurrence(repeated, AUDIT_KEY, AUDIT_COLUMNS).select(*AUDIT_COLUMNS))


def audit_with_names(audit_rows: DataFrame, tenants: DataFrame) -> DataFrame:
    """Audit rows with the tenant's stored name, deleted tenants included; NULL when unknown."""
    names = tenants.select("customer_id", "tenant_id", F.col("name").alias("tenant_name"))
    return audit_rows.join(names, ["customer_id", "tenant_id"], "left").select(
        "change_id", "customer_id", "tenant_id", "entity_type", "entity_id", "action", "changed_at",
        "tenant_name")
