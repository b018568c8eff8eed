"""Progress state: registry heads, per-pair change offsets and the registry offset.

Offsets come from what the pages say (``nextOffset``), never from the
highest id seen, so empty pages and pruned logs (status 410) move them too.
Offsets never move back: each is a running maximum, which is why repeated
page rows change nothing and every computation here is a ``max``
aggregate (partial, map-side) rather than an ordered loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcweave.functions.parse import parse_int
from cdcweave.operators.scan import max_before, row_number

PAIR = ["customer_id", "tenant_id"]


def registry_heads(reg_entries: DataFrame) -> DataFrame:
    """One row per cycle and pair: highest head, first-seen ``seq`` and row count."""
    return reg_entries.groupBy("cycle_no", *PAIR).agg(
        F.max("last_change_id").alias("head"),
        F.min("seq").alias("pair_order"),
        F.count(F.lit(1)).alias("rows"),
    )


def page_offsets(feed_pages: DataFrame, heads: DataFrame) -> DataFrame:
    """Offset each landed page moves its pair to, one row per page row.

    ``feed_pages`` are landed pages, or pages that already carry ``next_offset``
    (see ``shred.next_offsets_of_parsed``), which saves parsing the bodies again.

    A status-200 page moves to its ``nextOffset`` (its ``start_offset`` when
    missing); a 410 page jumps to 1 + the pair's registry head in that cycle
    (NULL when the registry did not list the pair). A page with another status
    moves nothing, but its pair is known from it. Columns: page columns,
    ``status``, ``moved_to`` and ``progressed``.
    """
    if "next_offset" in feed_pages.columns:
        pages = feed_pages.select(
            "fetch_id", "cycle_no", *PAIR, "pair_order", "page_no", "start_offset", "status", "next_offset")
    else:
        next_text = F.get_json_object(F.col("body"), "$.nextOffset")
        pages = feed_pages.select(
            "fetch_id", "cycle_no", *PAIR, "pair_order", "page_no", "start_offset", "status",
            F.when(F.col("status") == 200, F.coalesce(parse_int(next_text, "bigint"), F.col("start_offset")))
            .alias("next_offset"))
    # One narrow scan of the pages, joined to the per-cycle heads (one row per pair and cycle).
    both = pages.join(heads.select("cycle_no", *PAIR, (F.col("head") + 1).alias("head_next")),
                      ["cycle_no", *PAIR], "left")
    resume = F.when(F.col("status") == 410, F.col("head_next"))
    moved_to = F.when(F.col("status") == 200, F.col("next_offset")).otherwise(resume)
    progressed = (F.col("status") == 410) | ((F.col("status") == 200) & (F.col("next_offset") > F.col("start_offset")))
    return both.select("fetch_id", "cycle_no", *PAIR, "pair_order", "page_no", "start_offset", "status",
                       resume.alias("resume_offset"), moved_to.alias("moved_to"), progressed.alias("progressed"))


def offset_commit(cursor: DataFrame, offsets: DataFrame) -> DataFrame:
    """Saved change offset per pair after all pages: the running maximum, 1 for a new pair."""
    saved = cursor.groupBy(*PAIR).agg(F.max("next_change_offset").alias("saved"))
    moved = offsets.groupBy(*PAIR).agg(F.max("moved_to").alias("moved"))
    both = saved.join(moved, PAIR, "full_outer")
    return both.select(*PAIR, F.greatest(F.coalesce(F.col("saved"), F.lit(1).cast("bigint")),
                                         F.col("moved")).alias("next_change_offset"))


def registry_offset_commit(registry_pages_meta: DataFrame, reg_entries: DataFrame,
                           offsets: DataFrame) -> DataFrame:
    """Registry offset after the landed cycles (one row).

    A cycle commits when some pair's offset moved in it, or when its registry
    pages held at least 1,000 rows with both ids (so stale rows cannot pin
    the offset). A committing cycle moves the offset to the ``nextOffset`` of
    its last registry page. With no committing cycle, the lowest requested
    registry offset stays.
    """
    per_cycle = registry_pages_meta.groupBy("cycle_no").agg(
        F.max_by("next_offset", "start_offset").alias("next_offset"),
        F.min("start_offset").alias("first_offset"))
    rows = reg_entries.groupBy("cycle_no").agg(F.count(F.lit(1)).alias("registry_rows"))
    moved = offsets.where(F.col("progressed")).select("cycle_no").distinct().withColumn("moved", F.lit(True))
    cyc = per_cycle.join(rows, "cycle_no", "left").join(moved, "cycle_no", "left")
    commits = F.coalesce(F.col("moved"), F.lit(False)) | (F.coalesce(F.col("registry_rows"), F.lit(0)) >= 1000)
    return cyc.agg(
        F.coalesce(F.max_by(F.when(commits, F.col("next_offset")), F.when(commits, F.col("cycle_no"))),
                   F.min("first_offset")).alias("next_seq_offset"))


def pending_ranges(heads: DataFrame, cursor: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per cycle and pair listed by the registry: the offset at the start of the cycle, and whether to pull.

    The start offset folds the saved cursor and the pages of earlier cycles
    only. Pairs whose head is below it are stale and skipped.
    """
    saved = cursor.groupBy(*PAIR).agg(F.max("next_change_offset").alias("saved"))
    per_cycle = offsets.groupBy(*PAIR, "cycle_no").agg(F.max("moved_to").alias("moved"))
    marks = heads.select(*PAIR, "cycle_no", "head", F.lit(True).alias("is_head"), F.lit(None).cast("bigint").alias("moved"))
    u = per_cycle.select(*PAIR, "cycle_no", F.lit(None).cast("bigint").alias("head"),
                         F.lit(False).alias("is_head"), "moved").unionByName(marks)
    earlier = Window.partitionBy(*PAIR).orderBy("cycle_no").rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("before", F.max("moved").over(earlier))
    out = u.where("is_head").join(saved, PAIR, "left")
    from_offset = F.greatest(F.coalesce(F.col("saved"), F.lit(1).cast("bigint")), F.col("before"))
    return out.select("cycle_no", *PAIR, "head", from_offset.alias("from_offset"),
                      (F.col("head") >= from_offset).alias("pull"))


def known_pairs(cursor: DataFrame, offsets: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per landed cycle, the pairs that have a saved offset by the end of it, ranked by pair.

    A pair is known from its first progressing page (or from the start if it
    has a cursor row). The pair list per cycle is expanded with
    ``sequence`` and an equi-join on the landed cycles.
    """
    first_moved = offsets.where(F.col("progressed")).groupBy(*PAIR).agg(F.min("cycle_no").alias("since"))
    in_cursor = cursor.select(*PAIR).distinct().withColumn("since", F.lit(None).cast("bigint"))
    since = in_cursor.unionByName(first_moved).groupBy(*PAIR).agg(
        F.when(F.count_if(F.col("since").isNull()) > 0, F.lit(None).cast("bigint"))
        .otherwise(F.min("since")).alias("since"))
    bounds = cycles.agg(F.min("cycle_no").alias("lo"), F.max("cycle_no").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return cycles.sparkSession.createDataFrame(
            [], "cycle_no bigint, customer_id bigint, tenant_id bigint, rank bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    expanded = since.select(*PAIR, F.explode(F.sequence(
        F.greatest(F.coalesce(F.col("since"), F.lit(lo)), F.lit(lo)).cast("bigint"),
        F.lit(hi).cast("bigint"))).alias("cycle_no"))
    present = expanded.join(cycles.select("cycle_no").distinct(), "cycle_no", "left_semi")
    ranked = row_number(present, ["cycle_no"], [F.col(c) for c in PAIR], F.col("customer_id"), out="rank")
    return ranked.select("cycle_no", *PAIR, "rank")


def pruned_gaps(offsets: DataFrame) -> DataFrame:
    """Offset ranges skipped when a pruned log (410) made the pull jump to the registry head."""
    gone = offsets.where(F.col("status") == 410).dropDuplicates(["fetch_id"])
    return gone.select(
        "cycle_no", *PAIR, F.col("start_offset").alias("from_offset"), "resume_offset",
        F.when(F.col("resume_offset").isNotNull(),
               F.greatest(F.col("resume_offset") - F.col("start_offset"), F.lit(0).cast("bigint"))).alias("skipped"))


def bootstrap_pairs(feed_pages: DataFrame, cursor: DataFrame) -> DataFrame:
    """Pairs with pages but no saved offset, where their first pull started."""
    pages = feed_pages.join(cursor.select(*PAIR), PAIR, "left_anti")
    firsts = pages.groupBy(*PAIR).agg(
        F.min("cycle_no").alias("first_cycle"),
        F.min_by("start_offset", F.struct("cycle_no", "page_no", "fetch_id")).alias("first_offset"))
    return firsts.select(*PAIR, "first_cycle", "first_offset", (F.col("first_offset") == 1).alias("from_one"))


def backlog_per_pair(commit: DataFrame, reg_entries: DataFrame) -> DataFrame:
    """How far each pair's saved offset lags its latest registry head."""
    last = reg_entries.groupBy(*PAIR).agg(F.max("last_change_id").alias("last_head"))
    j = commit.join(last, PAIR, "left")
    return j.select(*PAIR, "last_head", F.col("next_change_offset").alias("next_offset"),
                    F.when(F.col("last_head").isNotNull(),
                           F.greatest(F.col("last_head") + 1 - F.col("next_change_offset"),
                                      F.lit(0).cast("bigint"))).alias("backlog"))


def page_chain_breaks(offsets: DataFrame, cursor: DataFrame) -> DataFrame:
    """Pages that do not start where their pair's running offset stood."""
    pages = offsets.where(F.col("status").isin(200, 410)).dropDuplicates(["fetch_id"])
    saved = cursor.groupBy(*PAIR).agg(F.max("next_change_offset").alias("saved"))
    bucket = F.struct("cycle_no", "pair_order", F.floor(F.col("page_no") / 1024).alias("page_block"))
    p = max_before(pages.join(saved, PAIR, "left"), PAIR, ["cycle_no", "pair_order", "page_no", "fetch_id"],
                   "moved_to", bucket)
    expected = F.greatest(F.coalesce(F.col("saved"), F.lit(1).cast("bigint")), F.col("before"))
    return p.where(F.col("start_offset") != expected).select(
        "fetch_id", *PAIR, "start_offset", expected.alias("expected_offset"))
