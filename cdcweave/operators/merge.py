"""The dimension merge: collapse, poison filter, soft delete, update, revive, insert.

The semantics apply events page by page, each page collapsed to
its last event per key. The same result needs no loop over pages:

1. :func:`collapse` keeps, per collapse unit (a page) and key, the entry
   with the highest change id (NULL ranks last, ties to the later
   position). It is a ``groupBy`` with ``max_by``, so copies of a page
   and huge groups are reduced map-side before the shuffle.
2. :func:`classify_poison` marks winners that cannot be applied.
3. :func:`fold` unions the stored rows (as the earliest event) with the
   applicable winners and reduces each key in one aggregation: attributes
   of the last upsert (else the stored ones), the deletion flag of the last
   event, and whether the key exists at all. A tombstone never writes
   attributes and never creates a row.

:func:`replay` gives, for each applied event, the state it found and the
transition it made; counts, histories and diffs are built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Transition labels of :func:`replay`.
INSERTED, UPDATED, REVIVED, DELETED, UNCHANGED = "inserted", "updated", "revived", "deleted", "unchanged"


def collapse(staged: DataFrame, unit: list[str], keys: list[str], rank: Column,
             with_group_size: bool = False) -> DataFrame:
    """Keep the highest-``rank`` row per ``unit`` + ``keys`` group (NULL keys form one group).

    Exact copies of a row (a page landed twice) are interchangeable winners.
    ``group_size`` counts the distinct positions in the group.
    """
    others = [c for c in staged.columns if c not in unit + keys]
    aggs = [F.max_by(F.struct(*others), rank).alias("w")]
    if with_group_size:
        aggs.append(F.count_distinct(F.col("position")).alias("group_size"))
    grouped = staged.groupBy(*unit, *keys).agg(*aggs)
    out = [*unit, *keys, *[F.col("w").getField(c).alias(c) for c in others]]
    if with_group_size:
        out.append("group_size")
    return grouped.select(*out)


def change_rank() -> Column:
    """Highest change id first, NULL ids last, ties to the later position."""
    return F.struct(F.col("change_id").isNotNull(), F.col("change_id"), F.col("position"))


def classify_poison(winners: DataFrame, key_names: list[str], data_names: list[str],
                    check_action: bool = True, bare_tombstones: bool = False) -> DataFrame:
    """Add ``reject_reason``: null_action, else null_key, else null_column (non-tombstones only).

    With ``bare_tombstones``, a tombstone needs no action.
    """
    key_null = F.lit(False)
    for k in key_names:
        key_null = key_null | F.col(k).isNull()
    data_null = F.lit(False)
    for d in data_names:
        data_null = data_null | F.col(d).isNull()
    reason = F.when(key_null, F.lit("null_key")).when(~F.col("is_tombstone") & data_null, F.lit("null_column"))
    if check_action:
        lacks_action = F.col("action").isNull() & ~(F.col("is_tombstone") & F.lit(bare_tombstones))
        reason = F.when(lacks_action, F.lit("null_action")).otherwise(reason)
    return winners.withColumn("reject_reason", reason)


def _events_and_stored(events: DataFrame, stored: DataFrame | None, keys: list[str],
                       data: list[str], step: Column, carry: list[str] | None = None) -> DataFrame:
    """Union stored rows (src 0) and events (src 1) under one ordering ``ord``.

    ``deleted_after`` is the deletion flag a row leaves behind: the stored
    flag, true after a tombstone, false after an upsert.
    """
    carry = carry or []
    ev = events.select(
        *keys,
        F.struct(F.lit(1).alias("src"), step.alias("step")).alias("ord"),
        F.col("is_tombstone"),
        F.lit(False).alias("is_stored"),
        F.col("is_tombstone").alias("deleted_after"),
        F.struct(*[F.col(d) for d in data]).alias("attrs"),
        F.struct(*[F.col(c) for c in carry]).alias("carry"),
    )
    if stored is None:
        return ev
    step_type = ev.schema["ord"].dataType["step"].dataType
    carry_type = ev.schema["carry"].dataType
    st = stored.select(
        *keys,
        F.struct(F.lit(0).alias("src"), F.lit(None).cast(step_type).alias("step")).alias("ord"),
        F.lit(False).alias("is_tombstone"),
        F.lit(True).alias("is_stored"),
        F.col("is_deleted").alias("deleted_after"),
        F.struct(*[F.col(d) for d in data]).alias("attrs"),
        F.lit(None).cast(carry_type).alias("carry"),
    )
    return st.unionByName(ev)


def fold(events: DataFrame, stored: DataFrame | None, keys: list[str], data: list[str],
         step: Column) -> DataFrame:
    """Final state per key after applying ``events`` in ``step`` order on top of ``stored``.

    ``events`` carry ``keys``, ``is_tombstone`` and ``data`` (already free of
    poison rows); ``stored`` carries ``keys``, ``data`` and ``is_deleted``.
    Returns ``keys``, ``data`` and ``is_deleted``, one row per key that exists.
    """
    u = _events_and_stored(events, stored, keys, data, step)
    value_source = F.col("is_stored") | ~F.col("is_tombstone")
    agg = u.groupBy(*keys).agg(
        F.max(F.when(value_source, F.struct(F.col("ord"), F.col("attrs")))).getField("attrs").alias("attrs"),
        F.max_by(F.col("deleted_after"), F.col("ord")).alias("is_deleted"),
        F.max(value_source).alias("exists"),
    )
    return agg.where(F.col("exists")).select(
        *keys, *[F.col("attrs").getField(d).alias(d) for d in data], "is_deleted")


def replay(events: DataFrame, stored: DataFrame | None, keys: list[str], data: list[str],
           step: Column, carry: list[str] | None = None,
           segments: list[tuple[str, int | None]] | None = None) -> DataFrame:
    """Each applied event with the state it found and the transition it made.

    Output: ``keys``, ``carry`` columns of the event, ``step``,
    ``is_tombstone``, ``data`` (the event's values), ``prev_exists``,
    ``prev_deleted``, ``prev_<d>`` for each attribute, and ``change``
    (inserted, updated, revived, deleted or unchanged). Stored rows
    themselves are not output.

    The state before an event is a scan over the key's earlier events. It is
    computed in two levels, so a key with a huge number of events is never
    handled by one task: events are cut into ordered segments (``segments``
    names step fields, optionally bucketed, whose order agrees with the step
    order; the default is the first step field), each segment is summarised
    by a partial aggregate, the summaries are scanned per key (one row per
    segment), and a window within each segment finishes the scan.
    """
    carry = carry or []
    u = _events_and_stored(events, stored, keys, data, step, carry)
    step_fields = u.schema["ord"].dataType["step"].dataType.fieldNames()
    segments = segments or [(step_fields[0], None)]
    seg_parts = [F.col("ord.src")]
    for name, bucket in segments:
        c = F.col("ord.step").getField(name)
        seg_parts.append(F.floor(c / F.lit(bucket)).cast("bigint") if bucket else c)
    value_source = F.col("is_stored") | ~F.col("is_tombstone")
    u = u.withColumn("seg", F.struct(*seg_parts)).withColumn("value_source", value_source)

    summary = u.groupBy(*keys, "seg").agg(
        F.max("value_source").alias("seg_any"),
        F.max(F.when(F.col("value_source"), F.struct(F.col("ord"), F.col("attrs")))).getField("attrs").alias("seg_attrs"),
        F.max_by("deleted_after", "ord").alias("seg_deleted"),
    )
    sw = Window.partitionBy(*keys).orderBy("seg")
    s_before = sw.rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *keys, "seg",
        F.max("seg_any").over(s_before).alias("pre_any"),
        F.last("seg_attrs", ignorenulls=True).over(s_before).alias("pre_attrs"),
        F.lag("seg_deleted", 1).over(sw).alias("pre_deleted"),
    )
    u = u.join(prefix, [*keys, "seg"])
    w = Window.partitionBy(*keys, "seg").orderBy("ord")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    u = u.select(
        "*",
        (F.coalesce(F.max("value_source").over(before), F.lit(False))
         | F.coalesce(F.col("pre_any"), F.lit(False))).alias("prev_exists"),
        F.coalesce(F.last(F.when(F.col("value_source"), F.col("attrs")), ignorenulls=True).over(before),
                   F.col("pre_attrs")).alias("prev_attrs"),
        F.coalesce(F.lag(F.col("deleted_after"), 1).over(w), F.col("pre_deleted")).alias("prev_deleted"),
    )
    attrs_differ = F.lit(False)
    for d in data:
        attrs_differ = attrs_differ | ~F.col("attrs").getField(d).eqNullSafe(F.col("prev_attrs").getField(d))
    change = (
        F.when(F.col("is_tombstone"),
               F.when(F.col("prev_exists") & ~F.coalesce(F.col("prev_deleted"), F.lit(False)), F.lit(DELETED))
               .otherwise(F.lit(UNCHANGED)))
        .when(~F.col("prev_exists"), F.lit(INSERTED))
        .when(F.coalesce(F.col("prev_deleted"), F.lit(False)), F.lit(REVIVED))
        .when(attrs_differ, F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return u.where(~F.col("is_stored")).select(
        *keys, *[F.col("carry").getField(c).alias(c) for c in carry],
        F.col("ord").getField("step").alias("step"), "is_tombstone",
        *[F.col("attrs").getField(d).alias(d) for d in data],
        "prev_exists", F.coalesce(F.col("prev_deleted"), F.lit(False)).alias("prev_deleted"),
        *[F.col("prev_attrs").getField(d).alias(f"prev_{d}") for d in data],
        change.alias("change"),
    )


def transition_counts() -> list[Column]:
    """Aggregate expressions counting real transitions of a :func:`replay` result."""
    c = F.col("change")
    return [
        F.count_if(c == INSERTED).alias("inserted"),
        F.count_if((c == UPDATED) | (c == REVIVED)).alias("updated"),
        F.count_if(c == DELETED).alias("deleted"),
    ]


def merge_events(events: DataFrame, stored: DataFrame | None, keys: list[str], data: list[str],
                 unit: list[str], rank: Column, step: Column) -> DataFrame:
    """Collapse events to one per ``unit`` and key (highest ``rank``), then fold them in ``step`` order.

    ``events`` carry ``keys``, ``unit`` columns, ``is_tombstone`` and ``data``;
    a key-only (edge) table simply has no ``data``.
    """
    winners = collapse(events.withColumn("_step", step), unit, keys, rank)
    return fold(winners, stored, keys, data, F.col("_step"))


def collapse_for_merge(events: DataFrame, keys: list[str], data: list[str], step: Column) -> DataFrame:
    """One change row per key for a row-level ``MERGE``: the batch's net effect on that key.

    Columns: ``keys``, ``has_upsert``, ``data`` (the last upsert's values,
    NULL without one) and ``last_is_tombstone``. Applied with
    :func:`merge_into`, or with :func:`apply_collapsed`, it gives the same
    rows as :func:`fold`.
    """
    ev = events.withColumn("_ord", step)
    agg = ev.groupBy(*keys).agg(
        F.max(~F.col("is_tombstone")).alias("has_upsert"),
        F.max(F.when(~F.col("is_tombstone"), F.struct(F.col("_ord"), *[F.col(d) for d in data])))
        .alias("_last_upsert"),
        F.max_by(F.col("is_tombstone"), F.col("_ord")).alias("last_is_tombstone"),
    )
    return agg.select(*keys, "has_upsert", *[F.col("_last_upsert").getField(d).alias(d) for d in data],
                      "last_is_tombstone")


def apply_collapsed(stored: DataFrame, changes: DataFrame, keys: list[str], data: list[str]) -> DataFrame:
    """The MERGE of :func:`merge_into` written as a join, for tables without row-level writes."""
    c = changes.select(*keys, "has_upsert", "last_is_tombstone", *[F.col(d).alias(f"_new_{d}") for d in data])
    j = stored.join(c, keys, "full_outer")
    matched = F.col("is_deleted").isNotNull()
    keep = matched | F.coalesce(F.col("has_upsert"), F.lit(False))
    deleted = F.when(F.col("last_is_tombstone").isNull(), F.col("is_deleted")).otherwise(F.col("last_is_tombstone"))
    return j.where(keep).select(
        *keys,
        *[F.when(F.coalesce(F.col("has_upsert"), F.lit(False)), F.col(f"_new_{d}")).otherwise(F.col(d)).alias(d)
          for d in data],
        deleted.alias("is_deleted"))


def merge_into(changes: DataFrame, table: str, keys: list[str], data: list[str]) -> None:
    """Apply collapsed changes to a catalog table that supports row-level ``MERGE`` (``DataFrame.mergeInto``).

    Matched keys take the last upsert's values when there is one and the
    deletion flag of the last event; unknown keys are inserted only when the
    batch upserts them. Absence never deletes.
    """
    target = table.split(".")[-1].strip("`")
    on = " AND ".join(f"`{target}`.`{k}` <=> s.`{k}`" for k in keys)
    src = changes.alias("s")
    upd = {d: F.col(f"s.`{d}`") for d in data}
    upd["is_deleted"] = F.col("s.last_is_tombstone")
    ins = {**{k: F.col(f"s.`{k}`") for k in keys}, **upd}
    (src.mergeInto(table, F.expr(on))
     .whenMatched(F.col("s.has_upsert")).update(upd)
     .whenMatched().update({"is_deleted": F.col("s.last_is_tombstone")})
     .whenNotMatched(F.col("s.has_upsert")).insert(ins)
     .merge())
