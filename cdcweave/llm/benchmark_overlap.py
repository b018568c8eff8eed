"""Benchmark decontamination with suffix arrays over the training documents.

Every shard of documents gets a suffix array over its words. Each suffix of a
benchmark item is looked up in it by binary search, which gives its longest
verbatim match and where it occurs. Documents whose words lie in benchmark
windows to a set share are contaminated.

The benchmark is the query set: it is sent to the executors in blocks of bounded
size, each of which meets all documents, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.frames import ROW, keyed, without

#: Words in a window; a shorter item is one window.
WINDOW = 13
#: Contaminated: at least one word in this many lies in a benchmark window.
HIT_SHARE = 20
#: Characters of benchmark text held by a task at once.
BLOCK_CHARS = 16 << 20


class BenchmarkBlock:
    """The words of some benchmark items as small ranks, ready to be searched for."""

    def __init__(self, items: list[tuple[object, str]], window: int = WINDOW):
        self.ids = ["" if item_id is None else str(item_id) for item_id, _ in items]
        data, offsets = tx.string_buffers(pa.array([body for _, body in items], pa.string()))
        data = tx.LOWER[data]
        starts, ends, bounds = tx.word_spans(data, offsets, tx.NOT_ALPHANUMERIC)
        prints = tx.fingerprints(data, starts, ends)
        self.vocabulary = tx.distinct(prints)
        self.sieve = np.zeros(1 << 16, bool)
        self.sieve[(self.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        ranks = np.searchsorted(self.vocabulary, prints).astype(np.int32) + 1
        words = np.diff(bounds)
        #: The test suffixes: every window start, padded with 0 behind a short item.
        item = np.repeat(np.arange(len(items)), np.where(words >= window, words - window + 1, np.minimum(words, 1)))
        first = np.arange(len(item)) - np.searchsorted(item, item) + bounds[:-1][item]
        length = np.minimum(words[item], window)
        steps = np.arange(window)
        padded = np.append(ranks, np.zeros(window, np.int32))
        self.item, self.first, self.length = item, first - bounds[:-1][item], length
        self.suffixes = np.where(steps < length[:, None], padded[first[:, None] + steps], 0)
        self.window, self.shortest = window, int(length.min()) if len(length) else 0

    def rank(self, prints: np.ndarray) -> np.ndarray:
        """The benchmark rank of each document word, 0 for words that no item holds."""
        out = np.zeros(len(prints), np.int32)
        maybe = np.flatnonzero(self.sieve[(prints & np.uint64(0xFFFF)).astype(np.int64)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.vocabulary, prints[maybe]), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == prints[maybe]
            out[maybe[known]] = at[known] + 1
        return out


class SuffixArray:
    """The suffixes of a shard that can hold a benchmark window, in lexicographic order.

    ``ranks`` holds the shard's words, 0 where no benchmark item has the word, and
    ``bounds`` the word offsets of its documents. A suffix cannot match ``shortest``
    words if a foreign word or its document's end comes sooner, so it is left out.
    """

    def __init__(self, ranks: np.ndarray, bounds: np.ndarray, depth: int, shortest: int):
        stops = ranks == 0
        stop_at = np.append(np.flatnonzero(stops), len(ranks))
        reach = stop_at[np.cumsum(stops) - stops] - np.arange(len(ranks))
        document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        reach = np.minimum(reach, bounds[1:][document] - np.arange(len(ranks)))
        places = np.flatnonzero(reach >= max(shortest, 1))
        steps = np.arange(depth)
        padded = np.append(ranks, np.zeros(depth, np.int32))
        rows = np.where(steps < reach[places, None], padded[places[:, None] + steps], 0)
        order = np.lexsort(rows.T[::-1]) if len(rows) else np.zeros(0, np.int64)
        self.places = places[order]
        self.keys = _as_bytes(rows[order])

    def range_of(self, prefixes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffixes that start with each prefix begin and end in the array."""
        beyond = np.where(np.arange(prefixes.shape[1]) < length[:, None], prefixes, np.iinfo(np.int32).max)
        return np.searchsorted(self.keys, _as_bytes(prefixes)), np.searchsorted(self.keys, _as_bytes(beyond), side="right")


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    """Rows of ranks as big-endian byte strings, which sort as the rows do."""
    rows = np.ascontiguousarray(rows.astype(">i4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _matches(block: BenchmarkBlock, array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a benchmark window: the window's number and the word where it occurs."""
    low, high = array.range_of(block.suffixes, block.length)
    found = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(found)), found)
    place = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found) + low[window]
    return window, array.places[place]


def _longest_runs(block: BenchmarkBlock, window: np.ndarray, place: np.ndarray, document: np.ndarray):
    """Per document with a match: (document, item, item word, document word, words) of the longest one.

    Windows that match at consecutive words of both texts form one longer match.
    """
    item, first = block.item[window], block.first[window]
    order = np.lexsort((place, place - first, item, document))
    item, first, place, document = item[order], first[order], place[order], document[order]
    joined = np.zeros(len(place), bool)
    joined[1:] = (place[1:] == place[:-1] + 1) & (first[1:] == first[:-1] + 1) & (item[1:] == item[:-1]) & (document[1:] == document[:-1])
    heads = np.flatnonzero(~joined)
    words = np.diff(np.append(heads, len(place))) - 1 + block.length[window[order][heads]]
    best = np.lexsort((place[heads], -words, document[heads]))
    best = best[np.append(True, np.diff(document[heads][best]) > 0)] if len(best) else best
    heads, words = heads[best], words[best]
    return document[heads], item[heads], first[heads], place[heads], words


def _spans(place: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of hit words: first word, word behind the last, and the document of each run."""
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, place, 1)
    np.add.at(depth, place + length, -1)
    hit = np.cumsum(depth)[:-1] > 0
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    edge = np.append(True, row[1:] != row[:-1]) if len(row) else np.zeros(0, bool)
    starts = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
    ends = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False))) + 1
    return starts, ends, row[starts]


_RESULT = ("id {id}, n_words long, spans array<struct<first: long, beyond: long>>, items array<string>, "
           "longest struct<item_id: string, item_word: long, document_word: long, n_words: long>")


def _search(rows: pa.RecordBatch, block: BenchmarkBlock) -> pa.RecordBatch:
    """What one block of the benchmark shares with each document of a shard."""
    data, offsets = tx.string_buffers(rows.column(1))
    data = tx.LOWER[data]
    starts, ends, bounds = tx.word_spans(data, offsets, tx.NOT_ALPHANUMERIC)
    ranks = block.rank(tx.fingerprints(data, starts, ends))
    spans, items, longest = ([[] for _ in range(rows.num_rows)], [[] for _ in range(rows.num_rows)], [None] * rows.num_rows)
    window, place = _matches(block, SuffixArray(ranks, bounds, block.window, block.shortest))
    if len(place):
        document = np.searchsorted(bounds, place, side="right") - 1
        for start, end, row in zip(*(x.tolist() for x in _spans(place, block.length[window], bounds))):
            spans[row].append({"first": start - int(bounds[row]), "beyond": end - int(bounds[row])})
        for pair in tx.distinct(document.astype(np.uint64) << np.uint64(32) | block.item[window].astype(np.uint64)).tolist():
            items[pair >> 32].append(block.ids[pair & 0xFFFFFFFF])
        for row, item, first, at, words in zip(*(x.tolist() for x in _longest_runs(block, window, place, document))):
            longest[row] = {"item_id": block.ids[item], "item_word": first, "document_word": at - int(bounds[row]), "n_words": words}
    return pa.record_batch([
        rows.column(0), pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("beyond", pa.int64())]))),
        pa.array(items, pa.list_(pa.string())),
        pa.array(longest, pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("document_word", pa.int64()), ("n_words", pa.int64())])),
    ], names=["id", "n_words", "spans", "items", "longest"])


def _blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's texts in lists of at most ``limit`` characters (one item at least)."""
    held, size = [], 0
    for row in benchmark.select(item_id, text).where(F.col(text).isNotNull()).toLocalIterator():
        if held and size + len(row[1]) > limit:
            yield held
            held, size = [], 0
        held.append((row[0], row[1]))
        size += len(row[1])
    yield held


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """How much of every document lies in benchmark passages.

    Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased.
    A document word is hit if it lies in an occurrence of ``window`` consecutive
    words of an item, or of a whole item of fewer words. One row per document row:
    the id, ``n_words``, ``n_hit``, ``items`` (sorted distinct ids, as strings, of
    the items with an occurring window), ``longest`` (the longest verbatim match
    and its place in both texts; the first of equals) and ``contaminated`` (at least
    every 20th word is hit). A null or empty text has no words and is clean; items
    without words match nothing; repeated documents each get their row, and other
    columns are ignored.
    """
    spark, own_id = documents.sparkSession, F.col("id")
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    blocks = _blocks(benchmark, item_id, text, block_chars)
    first = [next(blocks), *(block for block in [next(blocks, None)] if block)]
    if len(first) > 1 and doc_id != ROW:  # the results of several blocks are put together by row
        source, own_id = keyed(source).select(F.struct(ROW, "id").alias("id"), "text"), F.col("id.id")
    kind, found = source.schema["id"].dataType.simpleString(), []
    for items in chain(first, blocks):
        shared = spark.sparkContext.broadcast(BenchmarkBlock(items, window))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in tx.batches_by_size(batch, "text"):
                    yield _search(rows, shared.value)

        found.append(source.mapInArrow(search, _RESULT.format(id=kind)))
    result = found[0]
    if len(found) > 1:
        result = _joined(found)
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reached")),
        lambda so_far, span: F.struct(
            (so_far.hit + F.greatest(F.lit(0), span.beyond - F.greatest(span.first, so_far.reached))).alias("hit"),
            F.greatest(so_far.reached, span.beyond).alias("reached"))).hit
    return (result.withColumn("n_hit", covered)
            .select(own_id.alias(doc_id), "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"), "longest",
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def _joined(found: list[DataFrame]) -> DataFrame:
    """One row per document row from the results of several benchmark blocks; their ids tell rows apart.

    The first of equally long matches is the one that comes first in the document, then in the benchmark.
    """
    every = found[0].withColumn("block", F.lit(0))
    for number, other in enumerate(found[1:], 1):
        every = every.unionByName(other.withColumn("block", F.lit(number)))
    place = F.when(F.col("longest").isNotNull(), F.struct(-F.col("longest.n_words"), F.col("longest.document_word"), F.col("block")))
    return every.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"),
        F.min_by("longest", place).alias("longest"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the contaminated ones, in the columns they came with."""
    rows = keyed(documents)
    return without(rows, benchmark_overlap(rows, benchmark, doc_id=ROW, text=text).where("contaminated"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items it holds."""
    found = benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest")
