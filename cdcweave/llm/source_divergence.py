"""How far the sources of a language differ in the words they use.

Only terms that enough documents of a language hold can tell sources apart. They are
found from their first bytes: a prefix that too few documents hold cannot begin a
common term. Each level counts the documents of longer prefixes, but only of terms
whose shorter prefix was common, until every common prefix is a complete term.

A task learns of common prefixes through bitmaps of a fixed size, whatever the size of
the vocabulary. Prefixes that share a bit can only keep one another. The last pass
counts complete terms by their text, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.frames import stored
from cdcweave.llm.pieces import gather

#: Bytes that are no part of a term: all ASCII but letters.
NOT_LETTERS = tx.NOT_ALPHANUMERIC.copy()
NOT_LETTERS[0x30:0x3A] = True

#: Bits of a bitmap of common prefixes.
BITS = 1 << 26
#: Chances are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Added to every count, so that a term which a source lacks has a chance too.
PRIOR = 5
#: Bytes of text that a task looks at together.
SLICE = 2 << 20
#: Numbers in a block of chances that a task compares at once.
BLOCK = 1 << 20


class _Terms:
    """The terms of some documents as byte spans, and keys that tell terms and prefixes of different languages apart."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = tx.string_buffers(rows.column("text"))
        self.data = tx.LOWER[data]
        self.starts, self.ends, bounds = tx.word_spans(self.data, offsets, NOT_LETTERS)
        self.row = np.repeat(np.arange(rows.num_rows, dtype=np.uint64), np.diff(bounds))
        names, at = tx.string_buffers(rows.column("lang"))
        self.language = tx.fingerprints(names, at[:-1], at[1:])[self.row]

    def pick(self, which: np.ndarray) -> None:
        """Go on with some of the terms."""
        self.starts, self.ends, self.row, self.language = (part[which] for part in (self.starts, self.ends, self.row, self.language))

    def keys(self, length: int | None = None) -> np.ndarray:
        """52-bit keys of the terms' first ``length`` bytes; odd for complete terms, even for others."""
        stops = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        keys = tx.mix(tx.fingerprints(self.data, self.starts, stops) + self.language) >> np.uint64(12)
        return (keys & ~np.uint64(1)) | (stops == self.ends)


def _among(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    places = (keys >> np.uint64(1)) % np.uint64(BITS)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start, and the end of the last."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([values[1:] != values[:-1] for values in columns], axis=0), [True]]))


def _prefixes(batches: Iterable[pa.RecordBatch], low: int, high: int, common) -> Iterator[pa.RecordBatch]:
    """How many documents hold each prefix of ``high`` bytes, of terms whose ``low`` bytes are common."""
    for batch in batches:
        for rows in tx.batches_by_size(batch, "text", SLICE):
            terms = _Terms(rows)
            if low:
                terms.pick(terms.ends - terms.starts > low)
                terms.pick(_among(terms.keys(low), common.value))
            held = tx.distinct((terms.row << np.uint64(52)) | terms.keys(high)) & np.uint64((1 << 52) - 1)
            held.sort()
            runs = _runs(held)
            yield pa.record_batch([pa.array(held[runs[:-1]].view(np.int64)), pa.array(np.diff(runs))], names=["prefix", "docs"])


def _bitmaps(prefixes: DataFrame, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the prefixes that enough documents hold: those that go on, and complete terms."""
    place = F.shiftright("prefix", 1) % BITS + 1
    common = prefixes.groupBy("prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= threshold)
    pieces = (common.groupBy((F.col("prefix") % 2).alias("whole"), F.bitmap_bucket_number(place).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    maps = np.zeros((2, BITS // 8), np.uint8)
    for whole, piece, bits in pieces.toLocalIterator():
        maps[whole, (piece - 1) * len(bits):piece * len(bits)] = np.frombuffer(bits, np.uint8)
    return maps[0], maps[1]


def _counted(batches: Iterable[pa.RecordBatch], kept) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of the kept terms in each language and source."""
    for batch in batches:
        for rows in tx.batches_by_size(batch, "text", SLICE):
            terms = _Terms(rows)
            keys = terms.keys()
            found = _among(keys, kept.value)
            terms.pick(found)
            names = [rows.column(name).dictionary_encode() for name in ("lang", "source")]
            lang, source = (name.indices.to_numpy().astype(np.int64) for name in names)
            _, group = np.unique(lang * len(names[1].dictionary) + source, return_inverse=True)
            # Occurrences by group, term and document: runs of equal ones, then runs of equal groups and terms.
            order = np.lexsort((terms.row, keys[found], group[terms.row]))
            row, key, team = terms.row[order], keys[found][order], group[terms.row[order]]
            inner, outer = _runs(team, key, row), _runs(team, key)
            first = order[outer[:-1]]
            letters, ends = gather(terms.data, terms.starts, terms.ends - terms.starts, first)
            words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(letters))
            at = pa.array(terms.row[first].astype(np.int64))
            yield pa.record_batch([rows.column("lang").take(at), rows.column("source").take(at), words.cast(pa.string()),
                                   pa.array(np.diff(np.searchsorted(inner, outer))), pa.array(np.diff(outer))], names=["lang", "source", "term", "docs", "n"])


def common_terms(documents: DataFrame, threshold: int) -> DataFrame:
    """Occurrences ``n`` of each common term by ``lang`` and ``source``, where there are any.

    A term is common in a language if at least ``threshold`` of its documents hold it.
    """
    context = documents.sparkSession.sparkContext
    low, high, common, kept = 0, 4, None, np.zeros(BITS // 8, np.uint8)
    while common is None or common.value.any():
        level = documents.select("lang", "text").mapInArrow(partial(_prefixes, low=low, high=high, common=common), "prefix long, docs long")
        longer, whole = _bitmaps(level, threshold)
        kept |= whole
        common = context.broadcast(longer)
        low, high = high, 2 * high
    counts = documents.mapInArrow(partial(_counted, kept=context.broadcast(kept)), "lang string, source string, term string, docs long, n long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "terms")
    enough = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= threshold).select("lang", "term")
    return stored(counts.join(enough, ["lang", "term"]).select("lang", "source", "term", "n"), "common")


def _chance(count: Column) -> Column:
    """A term's share of all ``total`` occurrences of ``terms`` terms in parts, rounded down, plus one."""
    parts = (count + PRIOR).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", parts, (F.col("total") + PRIOR * F.col("terms")).cast("decimal(20,0)")) + 1


def _distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources of a language over some terms."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary):
            rows = batch.take(pa.array(np.flatnonzero(langs.indices.to_numpy() == number)))
            rest = rows.column("rest")[0].values.to_numpy()
            step = max(1, BLOCK // len(rest))
            for start in range(0, rows.num_rows, step):
                held = rows.column("held").slice(start, step)
                chances = np.tile(rest, (len(held), 1))
                row = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                chances[row, held.flatten().field("place").to_numpy()] = held.flatten().field("chance").to_numpy()
                for place in range(len(rest)):
                    apart = np.abs(chances - chances[:, place:place + 1]).sum(0)
                    yield pa.record_batch([pa.array([lang.as_py()] * len(rest)), pa.array(np.full(len(rest), place, np.int32)),
                                           pa.array(np.arange(len(rest), dtype=np.int32)), pa.array(apart)], names=["lang", "place", "other", "value"])


def source_divergence(documents: DataFrame, threshold: int = 30, top: int = 50) -> DataFrame:
    """How the sources of each language differ, from ``lang``, ``source`` and ``text``.

    A source's chance of a common term is its smoothed share of the source's common
    terms, in billionths. For each language and source, ``part`` tells two lists apart:

    - ``pair``: every other source of the language (``item``), by the summed
      differences between the two sources' chances (``value``);
    - ``term``: the ``top`` terms that the source favours most, by how far their chance
      exceeds that in the whole language.

    ``rank`` counts from 1 in each list, largest values first, equal ones by the bytes of
    ``item``. Nulls count as empty texts, repeated rows count each, and other columns are
    ignored. Sources without common terms are listed too.
    """
    documents = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = common_terms(documents, threshold)
    groups = documents.select("lang", "source").distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"))
    sizes = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("all_total"))
    groups = groups.join(sizes, "lang", "left").fillna(0, ["terms", "all_total"])
    groups = stored(groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    chances = counts.join(groups, ["lang", "source"]).withColumn("chance", _chance(F.col("n")))
    usual = whole.join(sizes.withColumnRenamed("all_total", "total"), "lang").select("lang", "term", _chance(F.col("all")).alias("usual"))
    favoured = chances.join(usual, ["lang", "term"]).where("chance > usual").select("lang", "source", F.col("term").alias("item"), (F.col("chance") - F.col("usual")).alias("value"))

    held = chances.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "chance")).alias("held"))
    rest = groups.where("terms > 0").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", _chance(F.lit(0)).alias("chance")))).alias("rest"))
    apart = held.join(rest.select("lang", "rest.chance"), "lang").select("lang", "held", F.col("chance").alias("rest"))
    apart = apart.mapInArrow(_distances, "lang string, place int, other int, value long").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source", "place")
    pairs = names.join(names.toDF("lang", "item", "other"), "lang").where("place != other").join(apart, ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(favoured.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
