"""URL rules looked up in a cascade of Bloom filters.

A rule names a host, with its subdomains, and the start of a path. The candidate
keys of a url are all its host's suffixes, each with the starts of its path that are
as long as a rule's. The universe is the set of candidate keys of all urls at hand.

The first filter holds the listed keys. The keys of the universe that it takes for
listed ones go into a second filter, the listed keys which that one takes for false
ones into a third, and so on, until no mistake is left. A key's first filter that
does not know it then tells exactly whether it is listed, so that urls need no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cdcweave.llm.frames import stored
from cdcweave.llm.text import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits for each key of a filter, and the probes of a key.
BITS_PER_KEY, PROBES = 10, 7
#: Bytes of all filters that every task may hold.
MOST_BYTES = 256 << 20

#: The rules of the default filter: what to do with urls under each.
DEFAULT_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key that could list a url, from the longest host on: host suffix and path start."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda start: start.isNotNull())
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.concat(suffix, start))))


@dataclass
class Filter:
    """A Bloom filter as a packed bit array; each level of a cascade hashes in its own way."""

    bits: np.ndarray
    size: int
    level: int

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether all bits of each key, given by two hashes, are set."""
        at = _places(first, second, self.size, self.level)
        return ((self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)


def _places(first: np.ndarray, second: np.ndarray, size: int, level: int) -> np.ndarray:
    """The bits of each key in a filter, one row per key."""
    first, second = mix(first + np.uint64(level)), mix(second + np.uint64(level))
    steps = np.arange(PROBES, dtype=np.uint64) * (second[:, None] | np.uint64(1))
    return ((first[:, None] + steps) % np.uint64(size)).astype(np.int64)


def _filter_of(keys: DataFrame, count: int, level: int) -> Filter:
    """The filter of some keys, made of the bytes that the executors combined."""
    size = max(64, BITS_PER_KEY * count)
    if size // 8 > MOST_BYTES:
        raise ValueError(f"{count} keys need a filter of {size // 8} bytes; tasks may hold {MOST_BYTES}")

    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series(list(_places(*_hashes(keys), size, level)))

    bits = keys.select(F.explode(places("key")).alias("bit"))
    packed = bits.groupBy(F.floor(F.col("bit") / 8).alias("byte")).agg(F.bit_or(F.pow(F.lit(2), F.col("bit") % 8).cast("int")).alias("mask"))
    out = np.zeros(size // 8 + 1, np.uint8)
    for part in packed.toLocalIterator():
        out[part[0]] = part[1]
    return Filter(out, size, level)


@dataclass
class Cascade:
    """Filters that tell exactly whether a key of the universe is listed."""

    levels: list[Filter]

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The parity of the first level that does not know a key decides."""
        out, open_ = np.zeros(len(first), bool), np.arange(len(first))
        for number, level in enumerate(self.levels):
            known = level.has(first[open_], second[open_])
            out[open_[~known]] = number % 2 == 1
            open_ = open_[known]
        out[open_] = len(self.levels) % 2 == 1
        return out


def _hashes(keys: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each key."""
    digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(key) for key in keys), np.uint64).reshape(-1, 2)
    return digests[:, 0], digests[:, 1]


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade of the ``key`` column of ``listed`` over that of ``universe``."""
    spark = listed.sparkSession
    inside = stored(listed.select("key").distinct(), "listed")
    outside = stored(universe.select("key").distinct().join(inside, "key", "left_anti"), "universe")
    levels: list[Filter] = []
    while (count := inside.count()) or not levels:
        levels.append(_filter_of(inside, count, len(levels)))
        shared = spark.sparkContext.broadcast(levels[-1])

        @F.pandas_udf("boolean")
        def mistaken(keys: pd.Series) -> pd.Series:
            return pd.Series(shared.value.has(*_hashes(keys)))

        inside, outside = stored(outside.where(mistaken("key")), "mistaken"), inside
    return Cascade(levels)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    ``rules`` has columns ``key`` (host and path start, like ``example.net/en/``) and
    ``verdict`` (allow or block). A url that no rule fits gets ``default`` and a null
    rule; so does a null url or one without ``://``, whose host and path are empty.
    Of a key listed as both, block holds. Columns of these names are replaced; all
    other columns and repeated rows stay.
    """
    spark = pages.sparkSession
    length = F.length("key") - F.length(F.substring_index("key", "/", 1))
    lengths = sorted(row[0] for row in rules.select(length.alias("n")).distinct().collect())
    parts = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    universe = parts.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    cascades = spark.sparkContext.broadcast([build_cascade(rules.where(F.col("verdict") == kind), universe) for kind in ("block", "allow")])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("_keys")
            row, names = np.repeat(np.arange(batch.num_rows), np.diff(own.offsets.to_numpy())), own.flatten().to_pylist()
            block, allow = (cascade.listed(*_hashes(names)) for cascade in cascades.value)
            rule, verdict = [None] * batch.num_rows, [default] * batch.num_rows
            for i in np.flatnonzero(block | allow).tolist():
                if rule[row[i]] is None or len(names[i]) > len(rule[row[i]]):
                    rule[row[i]], verdict[row[i]] = names[i], "block" if block[i] else "allow"
            yield pa.record_batch([*batch.columns[:-1], pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=[*batch.schema.names[:-1], "rule", "verdict"])

    parts = parts.drop("rule", "verdict")
    schema = StructType([*parts.schema, StructField("rule", StringType()), StructField("verdict", StringType())])
    return parts.withColumn("_keys", keys).mapInArrow(look_up, schema)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked by the default rules, and by which."""
    rules = spark.createDataFrame(list(DEFAULT_RULES.items()), "key string, verdict string")
    return judge(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
