"""Change-feed capture: landed pages -> staged rows -> per-page winners -> dimensions.

All stream tables that share a column shape (key and attribute types) run
through one plan: every entry is parsed once, routed to each table whose
entity type and filter it matches, and carried in a long form with
``table_name`` and positional columns ``k0..`` (keys) and ``d0..``
(attributes). The per-page collapse and the fold are then one shuffle each
for all tables together, keyed by ``table_name``, ``customer_id`` and the
keys, which spreads a large customer over many tasks.

Apply order is ``(cycle_no, pair_order, page_no)``; ``fetch_id`` breaks
ties so that every page is one step. Copies of a landed page collapse
into one winner per key, so repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions.parse import cast_text, first_present
from cdcweave.operators.merge import change_rank, classify_poison, collapse, fold, replay
from cdcweave.operators.ordered import states
from cdcweave.operators.shred import PAGE_COLUMNS, payload_map, shred_entries, typed_entries
from cdcweave.operators.staging import stream_tombstone
from cdcweave.specs import STREAM_SPECS, TableSpec


#: Replay segments: a pair's pages of one cycle, 1,024 pages at a time (one winner per key per page).
REPLAY_SEGMENTS = [("cycle_no", None), ("pair_order", None), ("page_no", 1024)]


def stream_step() -> Column:
    """Apply order of change pages."""
    return F.struct("cycle_no", "pair_order", "page_no", "fetch_id")


def key_cols(spec: TableSpec) -> list[str]:
    return [f"k{i}" for i in range(len(spec.keys))]


def data_cols(spec: TableSpec) -> list[str]:
    return [f"d{i}" for i in range(len(spec.data))]


def _shape(spec: TableSpec) -> tuple:
    return (tuple(c.spark_type().simpleString() for c in spec.keys),
            tuple(c.spark_type().simpleString() for c in spec.data), spec.scoped)


def check_same_shape(specs: tuple[TableSpec, ...] | list[TableSpec]) -> None:
    shapes = {_shape(s) for s in specs}
    if len(shapes) != 1:
        raise ValueError("tables processed in one plan must share key and attribute types")


def change_entries(feed_pages: DataFrame) -> DataFrame:
    """Typed change entries of all status-200 pages (copies of a page included)."""
    return typed_entries(shred_entries(feed_pages))


def stage_long(entries: DataFrame, specs: tuple[TableSpec, ...] | list[TableSpec]) -> DataFrame:
    """Route, map and cast entries for every table of ``specs`` in one pass.

    Output: ``table_name``, page columns, ``position``, ``change_id``,
    ``action``, ``is_tombstone``, ``k0..`` and ``d0..``. An entry that feeds
    several tables gives one row per table.
    """
    check_same_shape(specs)
    types = sorted({s.entity_type for s in specs})
    pre = entries.where(F.col("entity_type").isin(*types)).select(
        *PAGE_COLUMNS, "position", "change_id", "action", "entity_type", "payload",
        payload_map(F.col("payload")).alias("p"))
    # Routes carry the fields as text: all tables agree in their types, so one cast after the routing serves them all.
    routes = []
    for s in specs:
        cond = F.col("entity_type") == s.entity_type
        if s.entry_filter:
            cond = cond & F.coalesce(F.expr(s.entry_filter), F.lit(False))
        row = F.struct(
            F.lit(s.table).alias("table_name"),
            *[first_present(F.col("p"), c.fields).alias(f"k{i}") for i, c in enumerate(s.keys)],
            *[first_present(F.col("p"), c.fields).alias(f"d{i}") for i, c in enumerate(s.data)],
        )
        routes.append(F.when(cond, row))
    # A plain explode plus a null filter keeps the routing inside whole-stage codegen
    # (a lambda over the array would not be).
    routed = pre.select(
        *PAGE_COLUMNS, "position", "change_id", "action",
        stream_tombstone(F.col("action"), F.col("p")).alias("is_tombstone"),
        F.explode(F.array(*routes)).alias("r"),
    ).where(F.col("r").isNotNull())
    spec0 = specs[0]
    return routed.select(
        F.col("r.table_name").alias("table_name"), *PAGE_COLUMNS, "position", "change_id", "action",
        "is_tombstone",
        *[cast_text(F.col(f"r.k{i}"), c.type).alias(f"k{i}") for i, c in enumerate(spec0.keys)],
        *[cast_text(F.col(f"r.d{i}"), c.type).alias(f"d{i}") for i, c in enumerate(spec0.data)],
    )


#: Staged columns the merge needs besides the unit and keys (the rest would only widen its shuffles).
MERGE_COLUMNS = ["cycle_no", "pair_order", "page_no", "position", "change_id", "action", "is_tombstone"]


def page_winners(staged: DataFrame, spec0: TableSpec, with_group_size: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """Last event per table, page and (customer, key), with ``reject_reason`` for poison winners.

    ``keep`` narrows the carried columns (the collapse moves whole rows
    through its shuffle); by default every staged column is kept.
    """
    if keep is not None:
        staged = staged.select("table_name", "fetch_id", "customer_id", *key_cols(spec0), *keep)
    winners = collapse(staged, ["table_name", "fetch_id"], ["customer_id", *key_cols(spec0)],
                       change_rank(), with_group_size=with_group_size)
    return classify_poison(winners, key_cols(spec0), data_cols(spec0))


def stored_long(stored: dict[str, DataFrame] | None, specs) -> DataFrame | None:
    """Stored dimension rows in long form (``table_name``, customer, k.., d.., is_deleted)."""
    parts = []
    for s in specs:
        if stored and s.table in stored and stored[s.table] is not None:
            df = stored[s.table]
            parts.append(df.select(
                F.lit(s.table).alias("table_name"),
                *([F.col("customer_id")] if s.scoped else []),
                *[F.col(c.name).alias(f"k{i}") for i, c in enumerate(s.keys)],
                *[F.col(c.name).alias(f"d{i}") for i, c in enumerate(s.data)],
                F.col("is_deleted")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_keys_long(spec0: TableSpec) -> list[str]:
    return ["table_name", *(["customer_id"] if spec0.scoped else []), *key_cols(spec0)]


def capture_long(entries: DataFrame, specs=STREAM_SPECS,
                 stored: dict[str, DataFrame] | None = None,
                 stored_long_df: DataFrame | None = None) -> DataFrame:
    """Final dimension rows of all ``specs`` in long form.

    The stored state is given per table (``stored``) or already in long form
    (``stored_long_df``, as written by the lake).
    """
    spec0 = specs[0]
    winners = page_winners(stage_long(entries, specs), spec0, keep=MERGE_COLUMNS + data_cols(spec0))
    good = winners.where(F.col("reject_reason").isNull())
    base = stored_long_df if stored_long_df is not None else stored_long(stored, specs)
    return fold(good.withColumn("_step", stream_step()), base,
                merge_keys_long(spec0), data_cols(spec0), F.col("_step"))


#: Type of a page's place in the apply order.
STEP_TYPE = "struct<cycle_no: bigint, pair_order: bigint, page_no: bigint, fetch_id: bigint>"
#: Winner columns that states are made of.
STATE_COLUMNS = [*MERGE_COLUMNS, "tenant_id"]
#: Most (table, customer) pairs whose list is sent to every task to read only their stored states.
TOUCHED_BROADCAST_LIMIT = 1_000_000


def winner_states(winners: DataFrame, spec0: TableSpec) -> DataFrame:
    """The states that a batch's winners lead to, without those that cannot be merged (see ``operators.ordered``)."""
    good = winners.where(F.col("reject_reason").isNull()).withColumn("_step", stream_step())
    return states(good, merge_keys_long(spec0), data_cols(spec0), F.col("_step"))


def touched_states(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored states of the tables and customers that ``new`` touches, narrowed without a shuffle if these are few."""
    part = ["table_name", "customer_id"]
    touched = new.select(*part).distinct()
    return stored if touched.count() > TOUCHED_BROADCAST_LIMIT else stored.join(F.broadcast(touched), part, "left_semi")


def replay_long(entries: DataFrame, specs=STREAM_SPECS, stored: dict[str, DataFrame] | None = None,
                carry: list[str] | None = None) -> DataFrame:
    """Every applied winner of all ``specs`` with the transition it made (see ``merge.replay``)."""
    spec0 = specs[0]
    keep = MERGE_COLUMNS + data_cols(spec0) + [c for c in (carry or []) if c not in MERGE_COLUMNS]
    winners = page_winners(stage_long(entries, specs), spec0, keep=keep)
    good = winners.where(F.col("reject_reason").isNull())
    return replay(good.withColumn("_step", stream_step()), stored_long(stored, specs),
                  merge_keys_long(spec0), data_cols(spec0), F.col("_step"), carry=carry,
                  segments=REPLAY_SEGMENTS)


def table_view(long: DataFrame, spec: TableSpec) -> DataFrame:
    """One table's rows of a long-form result, with the table's own column names."""
    return long.where(F.col("table_name") == spec.table).select(
        *(["customer_id"] if spec.scoped else []),
        *[F.col(f"k{i}").alias(c.name) for i, c in enumerate(spec.keys)],
        *[F.col(f"d{i}").alias(c.name) for i, c in enumerate(spec.data)],
        "is_deleted")


def capture_table(feed_pages: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """One stream dimension after applying every landed page on top of ``stored``."""
    long = capture_long(change_entries(feed_pages), (spec,), {spec.table: stored} if stored is not None else None)
    return table_view(long, spec)
