"""Byte-level BPE encoding and decoding of whole documents.

Encoding looks each pre-token up twice at most. A minimal perfect hash over the
vocabulary gives the id of a pre-token that is a token itself. Any other one
starts as linked bytes; a heap names the neighbours of lowest rank to join next.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.pieces import Memory, PieceEncoder

#: Pre-tokens of the byte-level vocabularies: contractions, then runs of letters, digits and other signs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FACTOR = 0xD6E8FEB86659FD93


class PerfectHash:
    """Numbers ``n`` distinct byte strings with the slots 0 to n - 1, without gaps.

    Keys fall into buckets; each bucket stores the displacement that sends its keys
    to free slots. Buckets of one key are placed last and name their slot outright.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.displacements = len(keys), [0] * max(1, len(keys) // 2)
        buckets: list[list[int]] = [[] for _ in self.displacements]
        for key in keys:
            digest = xxhash.xxh3_64_intdigest(key)
            buckets[digest % len(buckets)].append(digest)
        free = bytearray(b"\1") * self.size
        singles = []
        for bucket in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[bucket]) < 2:
                singles += [bucket] * len(buckets[bucket])
                continue
            displacement = 0
            while True:
                slots = {self._slot(digest, displacement) for digest in buckets[bucket]}
                if len(slots) == len(buckets[bucket]) and all(free[s] for s in slots):
                    break
                displacement += 1
            self.displacements[bucket] = displacement
            for slot in slots:
                free[slot] = 0
        for bucket, slot in zip(singles, (s for s in range(self.size) if free[s])):
            self.displacements[bucket] = -slot - 1

    def _slot(self, digest: int, displacement: int) -> int:
        return (((digest ^ displacement * _FACTOR) * _FACTOR & 0xFFFFFFFFFFFFFFFF) >> 32) % self.size

    def __getitem__(self, key: bytes) -> int:
        """The slot of a key; a string that is no key also gets some slot."""
        digest = xxhash.xxh3_64_intdigest(key)
        displacement = self.displacements[digest % len(self.displacements)]
        return -displacement - 1 if displacement < 0 else self._slot(digest, displacement)


class ByteBpe:
    """A byte-level BPE vocabulary: token bytes by rank, which is also the token's id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.hash[token]] = (token, rank)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a rank file: lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def pre_token(self, token: bytes) -> list[int]:
        """The ids of one pre-token."""
        held, rank = self.slots[self.hash[token]]
        return [rank] if held == token else self._merge(token)

    def _merge(self, token: bytes) -> list[int]:
        """Join linked bytes by lowest rank, leftmost first, until no neighbours form a token."""
        size, rank_of, push, pop = len(token), self.ranks.get, heapq.heappush, heapq.heappop
        width = size.bit_length()
        low = (1 << width) - 1
        after, before = list(range(1, size + 2)), list(range(-1, size))
        # A heap entry is one number: rank, then start, then end of the joined pair.
        heap = [(rank << width | i) << width | i + 2 for i in range(size - 1) if (rank := rank_of(token[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            start, end = entry >> width & low, entry & low
            middle = after[start]
            if middle >= end or after[middle] != end:  # one of the two has been joined since
                continue
            after[start], after[middle] = end, size + 1
            if end < size:
                before[end] = start
                beyond = after[end]
                if (rank := rank_of(token[start:beyond])) is not None:
                    push(heap, (rank << width | start) << width | beyond)
            if start:
                ahead = before[start]
                if (rank := rank_of(token[ahead:end])) is not None:
                    push(heap, (rank << width | ahead) << width | end)
        out, at = [], 0
        while at < size:
            out.append(self.ranks[token[at:after[at]]])
            at = after[at]
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def encoder(self) -> PieceEncoder:
        """An encoder of string columns, for one task."""
        split, known = regex.compile(self.pattern).findall, Memory()

        def encode(pieces: list[str]) -> list[bytes]:
            out = []
            for piece in pieces:
                words = split(piece)
                held = [known.get(word) or known.keep(word, array("i", self.pre_token(word.encode())).tobytes()) for word in words]
                out.append(held[0] if len(held) == 1 else b"".join(held))
            return out

        return PieceEncoder(encode)


def encode_documents(documents: DataFrame, bpe: ByteBpe, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text: ``doc_id`` and ``ids`` (array of int).

    Special-token strings in a text are ordinary text. A null or empty text has an
    empty list, repeated rows each get their row, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bpe)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in batches:
            for rows in tx.batches_by_size(batch, "text"):
                ids, offsets = encoder(rows.column(1))
                yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], names=["id", "ids"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return (documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", doc_id))


def decode_documents(encoded: DataFrame, bpe: ByteBpe, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes of every list of token ids: ``doc_id`` and ``decoded`` (binary; null ids: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [shared.value.decode(row or ()) for row in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(decoded, pa.binary())], names=["id", "decoded"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    return (encoded.select(F.col(doc_id).alias("id"), F.col(ids).alias("ids"))
            .mapInArrow(decode, f"id {kind}, decoded binary").withColumnRenamed("id", doc_id))


def round_trip_digests(documents: DataFrame, bpe: ByteBpe, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and keep digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    one blank) and ``decoded_sha256`` (of the decoded bytes). A null text is empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bpe)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        encoder, decimal = bpe.encoder(), [str(i) for i in range(len(bpe.tokens))]
        for batch in batches:
            for rows in tx.batches_by_size(batch, "text"):
                ids, offsets = encoder(rows.column(1))
                digests = []
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = ids[start:end].tolist()
                    digests.append((hashlib.sha256(" ".join(map(decimal.__getitem__, own)).encode()).hexdigest(),
                                    hashlib.sha256(bpe.decode(own)).hexdigest()))
                yield pa.record_batch([rows.column(0), pa.array(np.diff(offsets)), *(pa.array([d[k] for d in digests], pa.string()) for k in (0, 1))],
                                      names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return (documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", doc_id))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe.from_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return round_trip_digests(spark.read.parquet(f"{root}/documents.parquet"), bpe)
