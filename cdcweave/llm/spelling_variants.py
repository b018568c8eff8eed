"""Groups of words that are spelling variants of one another.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are found by walking a trie of all words, held as a table of edges,
one level at a time. The walk is a table too: a row says that a word, read up to a
position, has reached a node, and that one edit is spent. Each level joins these rows
with the edges that leave their nodes.

An edit leaves half of a word untouched in front of it or behind it. So the trie is
walked twice, with the words as they are and reversed, and a walk may only spend its
edit in the second half. It then starts in the depth of the trie, where few edges
leave a node. Levels get longer with depth: even a word of a million letters takes
few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cdcweave.llm.frames import stored

#: Letters of a word: A-Z, a-z and the Latin letters from U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def occurrences(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word of every document as a row: ``doc_id`` and ``word``, with A-Z in lower case. A null text has none."""
    words = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return documents.select(F.col(doc_id).alias("doc_id"), F.explode(words).alias("word"))


def _levels(start: int, longest: int) -> Iterator[tuple[int, int]]:
    """Depths at which the trie's levels begin and end: three of one letter, then each twice as long as the last."""
    size, number = 1, 0
    while start <= longest:
        yield start, start + size
        start, number = start + size, number + 1
        size *= 2 if number > 2 else 1


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """All ordered pairs of near words: ``word`` and ``near``.

    ``words`` has distinct words of at least ``min_length`` letters in the column ``word``.
    """
    both = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))
    words = stored(words.select(F.inline(both)), "words")
    letters = F.length("text")
    longest = words.agg(F.max(letters)).first()[0] or 0
    walks, found = None, []
    for low, high in _levels(min_length // 2, longest):
        edges = (words.where(letters > low)
                 .groupBy("back", F.substring("text", 1, low).alias("node"), F.substring("text", low + 1, high - low).alias("label"))
                 .agg(F.max(letters <= high).alias("ends")))
        # Words that have reached this level without an edit and may spend it here.
        fresh = words.where((letters >= low) & (F.floor(letters / 2) < high)).withColumn("node", F.substring("text", 1, low))
        size = F.length("label")
        spent = [F.when((low + size + shift <= letters) & (F.levenshtein("label", F.substr("text", F.lit(low + 1), size + shift), 1) == 1), low + size + shift)
                 for shift in (-1, 0, 1)]
        moved = fresh.join(edges, ["back", "node"]).withColumn("at", F.explode(F.array(*spent))).where("at IS NOT NULL")
        if walks is not None:  # the edit is spent: only the edge with the word's next letters leads on
            ahead = walks.withColumn("label", F.substr("text", F.col("at") + 1, F.lit(high - low)))
            moved = moved.unionByName(ahead.join(edges, ["back", "node", "label"]).select(moved.columns[:3] + ["label", "ends", (F.col("at") + size).alias("at")]))
        moved = stored(moved.select("back", "text", F.concat("node", "label").alias("node"), "at", "ends"), "walks")
        found.append(moved.where(F.col("ends") & (F.col("at") == letters)).select("back", "text", "node"))
        walks = moved.where((F.col("at") < letters) & (F.length("node") == high)).select("back", "text", "node", "at")
    if not found:
        return words.select(F.col("text").alias("word"), F.col("text").alias("near")).limit(0)
    turned = [F.when(F.col("back"), F.reverse(name)).otherwise(F.col(name)) for name in ("text", "node")]
    return reduce(DataFrame.unionByName, found).select(turned[0].alias("word"), turned[1].alias("near")).distinct()


def spelling_variants(occurring: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word, from a table with one row per occurrence in the column ``word``.

    Words count if they have at least ``min_length`` letters and occur ``min_count``
    times. A word's ``form`` is its most frequent near word (of equal ones the first in
    code-point order), if that is at least ``ratio`` times as frequent; else it is null.
    ``root`` is where the forms lead in the end, the word itself if it has none. Further
    columns: ``n`` and ``form_n`` (occurrences) and ``n_near`` (near words). Null words
    are left out, repeated rows count each, and other columns are ignored.
    """
    counts = occurring.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counts = stored(counts, "counts")
    near = near_words(counts, min_length).join(counts.toDF("near", "near_n"), "near")
    best = stored(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")), "near")
    words = counts.join(best, "word", "left").select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    usual = F.col("near_n") >= ratio * F.col("n")
    words = stored(words.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where chains of forms end. Each round doubles the steps that a row looks ahead; forms get ever more frequent, so no chain is a ring."""
    while True:
        further = forms.join(forms.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        further = stored(further, "roots")
        forms = further.select("word", "root")
        if further.where("next IS NOT NULL").isEmpty():
            return forms
