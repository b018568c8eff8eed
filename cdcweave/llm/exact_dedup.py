"""Exact deduplication with keyed streaming state.

Documents flow through a stateful streaming aggregation whose state never
expires. For each digest of a normalised text it retains the smallest document
id, where that document's content lies, and how many documents came with it. The
state lives in RocksDB on the executors' disks, with copies in the shared folder.

A digest met more than once is a hit, and hits are confirmed on the full bytes of
their texts. Should different texts ever share a digest, they are told apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cdcweave.llm.frames import ROW, keyed, later_members, small, stored, without
from cdcweave.session import shared_dir

#: State on disk. Without preallocation, a partition with few keys takes little of it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def _folded(arrivals: DataFrame) -> DataFrame:
    """What the state retains for each digest."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file"))
    return arrivals.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))


def keep_state(arrivals: DataFrame, checkpoint: str, out: str) -> None:
    """Fold a stream of (id, file, digest) rows into the keyed state until its source is drained.

    Each micro-batch writes the hits among the keys it touched to ``out``: digest,
    ``first`` (the smallest id and the file with its content) and ``group_size`` so
    far. Copies are combined before the shuffle, so a text that fills a third of the
    input burdens no task. Rerun with the same folders, it goes on where it stopped.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.where("group_size > 1").write.mode("overwrite").parquet(f"{out}/batch={number}")

    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (_folded(arrivals).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _told_apart(copies: DataFrame) -> DataFrame:
    """Groups of (digest, text) where different texts share a digest."""
    mixed = copies.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high")
    return (copies.join(mixed.select("digest"), "digest", "left_semi").groupBy("digest", "text")
            .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id")).alias("first"), F.count(F.lit(1)).alias("group_size")))


def duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document row with the document that its group of equal texts keeps.

    Texts are equal if they are identical once each run of ASCII white space is one
    blank; a null text is an empty one. Columns: ``doc_id``, ``keep_id`` (the
    smallest id of the group), ``group_size``, ``kept`` and ``digest``. Rows that
    repeat one id each count and are kept or dropped together. Rows without an id
    come last in their group. Other columns are ignored.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("text"), F.input_file_name().alias("file"))
    source = source.withColumn("digest", digest(F.col("text")))
    folder = f"{shared_dir(spark)}/corpus/exact-{uuid.uuid4().hex}"
    source.select("id", "file", "digest").write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    _folded(arrivals.limit(0)).write.parquet(f"{folder}/hits/batch=-1")  # gives a table without any hit its columns
    keep_state(spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals"), f"{folder}/checkpoint", f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    hits = stored(hits.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size")), "hits")
    copies = source.join(small(hits.select("digest")), "digest", "left_semi")
    apart = stored(_told_apart(copies), "apart")
    result = arrivals.join(small(hits), "digest", "left").select("id", "digest", "first.id", "group_size").toDF("id", "digest", "keep_id", "group_size")
    if not apart.isEmpty():
        mixed = apart.select("digest").distinct()
        result = result.join(mixed, "digest", "left_anti").unionByName(
            source.join(apart, ["digest", "text"]).select("id", "digest", F.col("first.id").alias("keep_id"), "group_size"))
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return result.select(F.col("id").alias(doc_id), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         keep.eqNullSafe(F.col("id")).alias("kept"), "digest")


def deduplicate(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document row of each text, in the columns they came with: the one with the smallest id."""
    rows = keyed(documents)
    copies = duplicate_groups(rows, ROW, text).where("group_size > 1").select(ROW, F.col("keep_id").alias("group"))
    return without(rows, later_members(rows, copies, doc_id))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the first document with the same text, and how many share it."""
    groups = duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumnRenamed("digest", "text_sha256")
