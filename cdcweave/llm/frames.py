"""Saving intermediate tables and dropping rows by key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from cdcweave.session import shared_dir

#: Ids that are sent to every task at most; more of them are matched with a shuffle.
BROADCAST_IDS = 1_000_000
#: The column with the key of a row. Ids can be missing or repeated; keys are neither.
ROW = "_row_key"


def stored(frame: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: an executor lost later does not cost the work again.
    """
    path = f"{shared_dir(frame.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small(keys: DataFrame, limit: int = BROADCAST_IDS) -> DataFrame:
    """A stored table of keys, marked to be sent to every task if it has few rows.

    Joined with a short list, texts stay where they are; a long one is matched with a shuffle.
    """
    return F.broadcast(keys) if keys.limit(limit + 1).count() <= limit else keys


def keyed(documents: DataFrame) -> DataFrame:
    """The documents with a key for each row in the column ``ROW``.

    They are written with it, so a row has the same key however often it is read.
    """
    return stored(documents.withColumn(ROW, F.monotonically_increasing_id()), "rows", "zstd")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The keyed rows whose keys are not among ``dropped``, without their keys."""
    found = stored(dropped.select(ROW), "dropped")
    return rows.join(small(found), ROW, "left_anti").select([name for name in rows.columns if name != ROW])


def later_members(rows: DataFrame, groups: DataFrame, doc_id: str) -> DataFrame:
    """The keys of all rows in ``groups`` (row key and ``group``) but the first of each group.

    The first has the smallest id and, among equal ids, the smallest key. Rows
    without an id come last.
    """
    place = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(ROW).alias("row"))
    members = stored(rows.select(ROW, place.alias("place")).join(small(stored(groups, "groups")), ROW), "members")
    first = stored(members.groupBy("group").agg(F.min("place").alias("first")).select("group", "first.row"), "first")
    return members.join(small(first), "group").where(F.col(ROW) != F.col("row")).select(ROW)
