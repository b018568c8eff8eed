"""Token-id files: all documents in the order of their ids, as range-coded blocks.

A file holds records of whole documents: the documents' ids and lengths, and the
coded blocks of their token ids. Spark writes the records as Parquet, so that files
lie in any store it can reach and a lost executor leaves no half-written ones.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cdcweave.llm import text as tx, token_coder
from cdcweave.llm.pieces import PieceEncoder
from cdcweave.session import shared_dir

#: The id behind each document.
END_ID = 2
#: Token ids in a record, about.
RECORD_IDS = 3_000_000


def write_tokens(documents: DataFrame, tokenizer: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise every whole text and write the ids to ``path``.

    ``tokenizer`` is the JSON of a byte-level tokeniser. Special-token strings in a
    text are ordinary text, and each document ends with ``END_ID``. A null or empty
    text has only that. Documents without an id come first, and repeated rows each
    count; other columns are ignored.
    """
    shared, kind = documents.sparkSession.sparkContext.broadcast(tokenizer), documents.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(shared.value)
        model.encode_special_tokens = True
        encoder = PieceEncoder(lambda pieces: [np.array(e.ids, np.int32).tobytes() for e in model.encode_batch_fast(pieces, add_special_tokens=False)])
        part, number, names, lengths, held, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def record() -> pa.RecordBatch:
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(names[0].type)),
                                    pa.array([np.concatenate(lengths)]), pa.array([token_coder.encode(np.concatenate(held))], pa.list_(pa.binary()))],
                                   names=["part", "record", "ids", "lengths", "blocks"])

        for batch in batches:
            for rows in tx.batches_by_size(batch, "text", 2 << 20):
                ids, bounds = encoder(rows.column("text"))
                names.append(rows.column("id"))
                lengths.append(np.diff(bounds) + 1)
                held.append(np.insert(ids, bounds[1:], END_ID))
                size += len(held[-1])
                if size >= RECORD_IDS:
                    yield record()
                    number, names, lengths, held, size = number + 1, [], [], [], 0
        if names:
            yield record()

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    (source.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(pack, f"part int, record int, ids array<{kind}>, lengths array<long>, blocks array<binary>").write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian 32-bit numbers.
    """
    records = spark.read.parquet(path)
    kind = records.schema["ids"].dataType.elementType.simpleString()
    sizes = records.select("part", "record", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    # One number per part leaves the executors; records are counted within their parts.
    behind, starts = 0, []
    for part, size in sizes.groupBy("part").agg(F.sum("size")).orderBy("part").collect():
        starts.append((part, behind))
        behind += size
    offsets = spark.createDataFrame(starts, "part int, part_start long")
    within = Window.partitionBy("part").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(F.broadcast(offsets), "part")
              .select("part", "record", (F.col("part_start") + F.col("before")).alias("first")))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, lengths, blocks, first = (batch.column(c)[row] for c in ("ids", "lengths", "blocks", "first"))
                ids = token_coder.decode(blocks.as_py()).astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch([names.values, pa.array(starts + first.as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                                      names=["id", "start", "n_tokens", "ids_crc32"])

    return (records.join(F.broadcast(placed), ["part", "record"]).select("ids", "lengths", "blocks", "first")
            .mapInArrow(unpack, f"id {kind}, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what reading them back gives for each."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as lines:
        tokenizer = lines.read()
    path = f"{shared_dir(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, path)
    return read_tokens(spark, path).withColumnRenamed("id", "doc_id")
