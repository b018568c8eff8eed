"""Near-duplicate detection: MinHash bands, odd sketches and a check on full sets.

1. Each document becomes a set of word shingles. Documents with equal sets form a
   class, and only the first of each class goes on, so copies cost nothing more.
2. MinHash samples, cut into bands, put similar sets into common buckets.
3. The samples are also folded into a parity bitmap, the odd sketch. The number of
   set bits in the XOR of two sketches estimates high similarities well enough to
   drop most candidates before their texts are fetched. A second odd sketch, of the
   whole set, bounds the similarity: two sets differ in at least as many shingles as
   their bitmaps differ in bits.
4. What remains is confirmed on the full shingle sets.

Pairs are not listed within a bucket. First every member meets the bucket's first
document only, and confirmed links are merged into components. Then just those
members that still belong to different components are compared with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.components import components
from cdcweave.llm.frames import ROW, keyed, later_members, small, stored, without

#: 64-bit words in an odd sketch.
SKETCH_WORDS = 8
#: 64-bit words in the bitmap of a whole set.
SET_WORDS = 16
#: Members of a bucket that one task compares with each other; larger buckets are cut into blocks.
BLOCK = 1000


@dataclass(frozen=True)
class Similarity:
    """What counts as near: Jaccard similarity of ``shingle``-word sets of ``percent`` or more.

    ``rows`` samples make a band. There are as many bands as it takes to overlook a
    link at the threshold with a probability of ``miss`` at most.
    """

    shingle: int = 5
    percent: int = 80
    rows: int = 5
    miss: float = 1e-7
    samples: int = 256

    @property
    def bands(self) -> int:
        """Bands needed for ``miss``."""
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))

    @property
    def most_bits(self) -> int:
        """Set bits in the XOR of two sketches at most, for a pair at the threshold (with a wide margin)."""
        bits, near, count = 64 * SKETCH_WORDS, self.percent / 100, max(self.samples, self.bands * self.rows)
        differing = count * (1 - near) + 5 * math.sqrt(count * near * (1 - near))
        return math.ceil(bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing)) + 2 * math.sqrt(bits))


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tx.string_buffers(column)
    data = tx.LOWER[data]
    starts, ends, bounds = tx.word_spans(data, offsets, tx.BLANKS)
    return tx.shingle_sets(tx.fingerprints(data, starts, ends), bounds, size)


def _samples(keys: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash samples of each non-empty set, one row per sample."""
    factors = tx.mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    spread = tx.mix(keys)
    return np.array([np.minimum.reduceat((spread * factor) >> np.uint64(32), bounds[:-1]) for factor in factors])


def _signatures(rows: pa.RecordBatch, near: Similarity) -> pa.RecordBatch:
    keys, bounds = _sets(rows.column(1), near.shingle)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    digests = [hashlib.blake2b(keys[bounds[r]:bounds[r + 1]].tobytes(), digest_size=16).digest() if sizes[r] else None for r in range(len(sizes))]
    bands = np.zeros((len(sizes), near.bands), np.int64)
    sketch = np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
    if len(full):
        samples = _samples(keys, np.append(bounds[full], len(keys)), max(near.samples, near.bands * near.rows))
        number = np.arange(len(samples), dtype=np.uint64)[:, None]
        salted = tx.mix(samples ^ (number << np.uint64(32)))
        banded = salted[:near.bands * near.rows].reshape(near.bands, near.rows, len(full))
        bands[full] = tx.mix((banded * (tx.mix(np.arange(near.rows, dtype=np.uint64) + np.uint64(77)) | np.uint64(1))[None, :, None]).sum(1, dtype=np.uint64)).T.view(np.int64)
        for sample in salted:
            bit = sample >> np.uint64(64 - 9)  # 512 bits
            sketch[full, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
    row = np.repeat(np.arange(len(sizes)), sizes)
    flips = np.bincount(row * 64 * SET_WORDS + (tx.mix(keys) % np.uint64(64 * SET_WORDS)).astype(np.int64), minlength=len(sizes) * 64 * SET_WORDS)
    whole = np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(-1, SET_WORDS)
    sketch = np.hstack([sketch, whole])
    lists = lambda array: pa.ListArray.from_arrays(np.arange(len(array) + 1, dtype=np.int32) * array.shape[1], pa.array(array.ravel()))
    return pa.record_batch([rows.column(0), pa.array(sizes.astype(np.int64)), pa.array(digests, pa.binary()), lists(bands), lists(sketch.view(np.int64))],
                           names=["id", "n_shingles", "same", "bands", "sketch"])


def _bits_apart(left: Column, right: Column) -> Column:
    return sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _confirmed(pairs: DataFrame, source: DataFrame, near: Similarity) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    texts = stored(source.join(small(ids), "id", "left_semi"), "texts")

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.batches_by_size(batch, "left"):
                (left, ends), (right, others) = _sets(rows.column("left"), near.shingle), _sets(rows.column("right"), near.shingle)
                row = lambda bounds: np.repeat(np.arange(rows.num_rows, dtype=np.uint64), np.diff(bounds)) << np.uint64(52)
                both = np.sort(np.concatenate([left | row(ends), right | row(others)]))
                common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(52)).astype(np.int64), minlength=rows.num_rows)
                union = np.diff(ends) + np.diff(others) - common
                yield rows.select(["a", "b"]).filter(pa.array((100 * common >= near.percent * union) & (union > 0)))

    kind = source.schema["id"].dataType.simpleString()
    return (pairs.join(texts.toDF("b", "right"), "b").join(texts.toDF("a", "left"), "a").select("a", "b", "left", "right")
            .mapInArrow(confirm, f"a {kind}, b {kind}"))


def _apart(entries: DataFrame, classes: DataFrame, near: Similarity) -> DataFrame:
    """Candidate pairs of different components within the buckets of ``entries``.

    ``entries`` has key, id and component. A bucket of many members is cut into
    blocks, and each pair of blocks is compared by itself.
    """
    mixed = (entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
             .where("low != high").select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    member = (entries.join(mixed, "key").join(classes.select("id", "n_shingles", "sketch"), "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    groups = (member.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .agg(F.collect_list(F.struct("id", "component", "block", "n_shingles", "sketch")).alias("members")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            bounds, rows = members.offsets.to_numpy(), members.values
            if not len(rows):
                continue
            ids, component, block, sizes = (rows.field(k) for k in ("id", "component", "block", "n_shingles"))
            component, block, sizes = component.dictionary_encode().indices.to_numpy(), block.to_numpy(), sizes.to_numpy()
            sketches = rows.field("sketch").flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS + SET_WORDS)
            across = np.repeat(batch.column("low").to_numpy() != batch.column("high").to_numpy(), np.diff(bounds))
            end_of = np.repeat(bounds[1:], np.diff(bounds))
            left, right = [], []
            for i, end in enumerate(end_of.tolist()):
                if i + 1 < end:
                    bits = np.bitwise_count(sketches[i + 1:end] ^ sketches[i])
                    near_by = (bits[:, :SKETCH_WORDS].sum(1, dtype=np.int64) <= near.most_bits) & (component[i + 1:end] != component[i]) & (~across[i] | (block[i + 1:end] != block[i]))
                    differing = (100 + near.percent) * bits[:, SKETCH_WORDS:].sum(1, dtype=np.int64)
                    near_by &= differing <= (100 - near.percent) * (sizes[i + 1:end] + sizes[i])
                    found = np.flatnonzero(near_by) + i + 1
                    left.append(np.full(len(found), i)), right.append(found)
            left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
            yield pa.record_batch([ids.take(pa.array(left)), ids.take(pa.array(right))], names=["a", "b"])

    kind = entries.schema["id"].dataType.simpleString()
    pairs = groups.mapInArrow(compare, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", near: Similarity = Similarity()) -> DataFrame:
    """One row per document row with the component of near-duplicates it belongs to.

    Words are runs without ASCII white space, with A-Z lower-cased. A document's set
    holds its distinct shingles; with fewer words, the whole sequence is the only
    one. Documents are linked if their sets are similar enough, and a component is
    what links connect. Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the
    component's smallest id) and ``kept`` (it is this one). A document without words
    is linked with nothing. Rows without an id are linked with nothing and have no
    component, but are kept. Rows that share an id count as one document.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.batches_by_size(batch, "text"):
                yield _signatures(rows, near)

    signed = stored(source.mapInArrow(sign, f"id {kind}, n_shingles long, same binary, bands array<long>, sketch array<long>"), "signatures")
    usable = signed.where("id is not null and n_shingles > 0")
    classes = stored(usable.groupBy("same").agg(F.min(F.struct("id", "n_shingles", "bands", "sketch")).alias("first")).select("same", "first.*"), "classes")
    entries = classes.select("id", F.explode("bands").alias("key"))
    sketches = classes.select("id", "sketch")

    buckets = entries.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last").select("key", "a")
    stars = entries.join(buckets, "key").where("a != id").select("a", F.col("id").alias("b")).distinct()
    stars = (stars.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
             .where(_bits_apart(F.col("left"), F.col("right")) <= near.most_bits).select("a", "b"))
    stars = stored(stars, "stars")
    links = stored(_confirmed(stars, source, near), "links")

    label = components(links)
    placed = (classes.select("id", "bands").join(label, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.explode("bands").alias("key")))
    rest = stored(_apart(placed, classes, near).join(stars, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        label = components(links.unionByName(stored(_confirmed(rest, source, near), "links")))

    joined = classes.join(label, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    result = signed.select("id", "n_shingles", "same").join(joined, "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", near: Similarity = Similarity()) -> DataFrame:
    """One document row of each component of near-duplicates, in the columns they came with: the one with the smallest id."""
    rows = keyed(documents)
    found = stored(near_duplicates(rows, ROW, text, near).select(ROW, F.col("component_id").alias("group"), "kept"), "components")
    several = stored(found.where("not kept").select("group").distinct(), "several")
    return without(rows, later_members(rows, found.join(small(several), "group", "left_semi").select(ROW, "group"), doc_id))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), near=Similarity(shingle=3, percent=85))
