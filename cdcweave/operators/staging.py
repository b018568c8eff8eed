"""Route, map and cast entries per declared table.

Routing keeps the entries of one entity type (exact, case-sensitive) and,
optionally, a payload predicate. Mapping takes, per column, the first
alias field present in the payload as text, then casts it leniently: a
malformed first alias does not fall back to a later one. The machine
payload is parsed once per entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions.parse import cast_text, first_present, is_true_text
from cdcweave.operators.shred import PAGE_COLUMNS, payload_map
from cdcweave.specs import TableSpec


def stream_tombstone(action: Column, p: Column, loose_flags: bool = False) -> Column:
    """An entry deletes when its action is exactly DELETE, isDeleted is true or op is 'delete'."""
    return (F.coalesce(action == "DELETE", F.lit(False))
            | is_true_text(p.getField("isDeleted"), loose_flags)
            | F.coalesce(p.getField("op") == "delete", F.lit(False)))


def stage_stream(entries: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed staged rows of one change-feed table.

    ``entries`` are typed change entries (see ``shred.typed_entries``).
    Output: page columns, ``position``, ``change_id``, ``action``,
    ``is_tombstone``, the key columns and the data columns.
    """
    routed = entries.where(F.col("entity_type") == spec.entity_type)
    if spec.entry_filter:
        routed = routed.where(F.coalesce(F.expr(spec.entry_filter), F.lit(False)))
    withp = routed.select(*PAGE_COLUMNS, "position", "change_id", "action", payload_map(F.col("payload")).alias("p"))
    mapped = [cast_text(first_present(F.col("p"), c.fields), c.type).alias(c.name)
              for c in spec.keys + spec.data]
    return withp.select(
        *PAGE_COLUMNS, "position", "change_id", "action",
        stream_tombstone(F.col("action"), F.col("p"), spec.loose_flags).alias("is_tombstone"),
        *mapped,
    )


def stage_catalogue(values: DataFrame, spec: TableSpec, context_cols: list[str]) -> DataFrame:
    """Typed staged rows of one catalogue table from exploded body values.

    ``values`` carries ``context_cols``, ``position`` and ``value`` (one
    entity as JSON text). A tombstone is ``isDeleted`` true (see
    ``is_true_text``); missing or other values are false.
    """
    withp = values.select(*context_cols, "position", payload_map(F.col("value")).alias("p"))
    tomb = None
    for f in spec.tombstone_fields:
        t = is_true_text(F.col("p").getField(f), spec.loose_flags)
        tomb = t if tomb is None else (tomb | t)
    mapped = [cast_text(first_present(F.col("p"), c.fields), c.type).alias(c.name)
              for c in spec.keys + spec.data]
    return withp.select(*context_cols, "position", tomb.alias("is_tombstone"), *mapped)
