"""Toxicity scores from a support vector machine over a subsequence string kernel.

The kernel compares two words by the letter triples they share in order. A triple
with gaps counts less for each letter skipped, so an insult with inserted signs or
another ending still resembles the one that was learned. Landmark words give the
Nyström approximation of the kernel, in which the machine is linear.

Labels say only that a text is toxic, not where. Training therefore alternates
between choosing the most telling words of each toxic text and fitting the machine
to tell them from the words of clean texts. A text is judged by its worst two words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.frames import ROW, keyed, without

#: Labelled texts that the machine learns from at most, half of them of each label, and their characters.
SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 24_000_000
#: Landmark words of the Nyström approximation.
LANDMARKS = 160
#: Weight of a triple for each letter it skips, and letters from its first to its last at most.
DECAY, SPAN = 0.6, 6
#: A text is called toxic from this score on.
THRESHOLD = 0.7

#: Letters whose triples are kept for further products.
KEPT_LETTERS = 1_000_000

#: Letters as small codes: a-z without case, the last byte of accented letters without case, and word starts.
_WORD = 59
_ALPHABET = 60
_CODES = np.zeros(256, np.int32)
_CODES[0x61:0x7B] = _CODES[0x41:0x5B] = np.arange(1, 27)
_CODES[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 0x1F)
_CODES[tx.BLANKS] = _WORD
_GAPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


class Words:
    """Words as runs of letter codes, each led by a word start, with their letter triples."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.starts, self._kept = codes, np.flatnonzero(codes == _WORD), None
        squares = np.zeros(len(codes), np.float32)
        for _, weight in self._triples():
            squares[:len(weight)] += weight * weight
        #: Length of each word's feature vector, 0 for words of fewer than two letters.
        self.norms = np.sqrt(np.add.reduceat(squares, self.starts)) if len(self.starts) else np.zeros(0, np.float32)

    def _triples(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """The triples that start at each letter and their weights, for one pair of gaps after another."""
        if self._kept is not None:
            return self._kept
        made = (self._with_gaps(middle, last) for middle, last in _GAPS)
        if len(self.codes) > KEPT_LETTERS:
            return made
        self._kept = list(made)
        return self._kept

    def _with_gaps(self, middle: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        codes, count = self.codes, max(0, len(self.codes) - last)
        inside = ~np.logical_or.reduce([codes[k:k + count] == _WORD for k in range(1, last + 1)])
        index = (codes[:count] * _ALPHABET + codes[middle:middle + count]) * _ALPHABET + codes[last:last + count]
        return index, np.float32(DECAY ** (last - 2)) * inside

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Each word's unit feature vector times a vector of triple weights."""
        total = np.zeros(len(self.codes), np.float32)
        for index, weight in self._triples():
            total[:len(index)] += weights[index] * weight
        return np.add.reduceat(total, self.starts) / np.maximum(self.norms, 1e-6) if len(self.starts) else total

    def features(self, word: int) -> np.ndarray:
        """The unit feature vector of one word."""
        out = np.zeros(_ALPHABET ** 3, np.float32)
        begin = self.starts[word]
        end = self.starts[word + 1] if word + 1 < len(self.starts) else len(self.codes)
        for index, weight in self._triples():
            np.add.at(out, index[begin:end], weight[begin:end])
        return out / max(self.norms[word], 1e-6)

    def take(self, words: np.ndarray) -> Words:
        """Some of the words, in the order given."""
        lengths = np.diff(np.append(self.starts, len(self.codes)))
        picked = lengths[words]
        at = np.arange(picked.sum()) - np.repeat(np.cumsum(picked) - picked, picked) + np.repeat(self.starts[words], picked)
        return Words(self.codes[at])


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letter codes of texts that each start with a blank, and the first word of each text."""
    data, offsets = tx.string_buffers(column)
    codes = _CODES[data]
    return codes[codes > 0], np.searchsorted(np.flatnonzero(codes == _WORD), offsets[:-1])


def _worst_two(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The highest and second-highest word score of each text."""
    first = np.maximum.reduceat(scores, starts)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(scores))))
    top = np.flatnonzero(scores == first[text])
    top = top[np.append(True, text[top][1:] != text[top][:-1])]
    rest = scores.copy()
    rest[top] = -1.5
    return np.stack([first, np.maximum.reduceat(rest, starts)], 1)


@dataclass
class ToxicityModel:
    """Weights of the letter triples, and how a text's two worst words make its score."""

    triples: np.ndarray
    bias: float
    slopes: np.ndarray
    offset: float

    def words(self, words: Words) -> np.ndarray:
        """The machine's output for each word, over 0 for the toxic side."""
        return np.where(words.norms > 0, np.clip(words.dot(self.triples) + self.bias, -1.5, 1.5), -1.5)

    def texts(self, column: pa.Array) -> np.ndarray:
        """The probability that each text (led by a blank) is toxic."""
        codes, starts = _codes(column)
        words = Words(codes)
        return _logistic(_worst_two(self.words(words), starts) @ self.slopes + self.offset)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _support_vectors(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    features = np.hstack([features, np.ones((len(features), 1))])
    out = np.zeros(features.shape[1])
    weights = weights / weights.sum()
    for _ in range(30):
        inside = signs * (features @ out) < 1
        held, share = features[inside], weights[inside, None]
        step = np.linalg.solve((held * share).T @ held + penalty * np.eye(len(out)), (held * share).T @ signs[inside])
        if np.abs(step - out).max() < 1e-6:
            break
        out = step
    return out


def _calibrated(worst: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights that turn the two worst word scores into a probability."""
    features, out = np.hstack([worst, np.ones((len(worst), 1))]), np.zeros(3)
    for _ in range(50):
        chance = _logistic(features @ out)
        slope = (features * (chance * (1 - chance))[:, None]).T @ features + 0.05 * np.eye(3)
        out = out + np.linalg.solve(slope, features.T @ (toxic - chance) - 0.05 * out)
    return out[:2], float(out[2])


def _vocabulary(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of all texts, and (text, word) for each word that a text has."""
    prints, runs, lengths, pairs = [], [], [], []
    column = pa.record_batch([pa.array([" " + text for text in texts], pa.large_string())], names=["text"])
    done = 0
    for rows in tx.batches_by_size(column, "text"):
        codes, text_starts = _codes(rows.column(0))
        starts = np.flatnonzero(codes == _WORD)
        sizes = np.diff(np.append(starts, len(codes)))
        own = tx.fingerprints(codes.astype(np.uint8), starts, starts + sizes)
        text = np.repeat(np.arange(rows.num_rows), np.diff(np.append(text_starts, len(starts)))) + done
        _, first = np.unique(own, return_index=True)
        prints.append(own[first])
        lengths.append(sizes[first])
        runs.append(codes[np.repeat(starts[first] - np.cumsum(sizes[first]) + sizes[first], sizes[first]) + np.arange(sizes[first].sum())].astype(np.uint8))
        pairs.append((text, own))
        done += rows.num_rows
    known, first = np.unique(np.concatenate(prints), return_index=True)
    lengths, runs = np.concatenate(lengths), np.concatenate(runs)
    starts, sizes = (np.cumsum(lengths) - lengths)[first], lengths[first]
    words = Words(runs[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())].astype(np.int32))
    held = [tx.distinct(text.astype(np.uint64) << np.uint64(32) | np.searchsorted(known, own).astype(np.uint64)) for text, own in pairs]
    held = np.concatenate(held)
    return words, (held >> np.uint64(32)).astype(np.int64), (held & np.uint64(0xFFFFFFFF)).astype(np.int64)


def train(texts: list[str], toxic: list[int], rounds: int = 3) -> ToxicityModel:
    """Fit a model to whole texts with labels 0 and 1.

    Without texts of both labels, every text gets the share of toxic ones, halved.
    """
    toxic = np.array(toxic, float)
    if not 0 < toxic.sum() < len(toxic):
        share = min(max(toxic.mean() / 2 if len(toxic) else 0.0, 0.01), 0.5)
        return ToxicityModel(np.zeros(_ALPHABET ** 3, np.float32), 0.0, np.zeros(2), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(7)
    words, text_of, number = _vocabulary(texts)
    usable = words.norms > 0

    in_toxic = np.bincount(number, toxic[text_of], len(usable))
    in_clean = np.bincount(number, 1 - toxic[text_of], len(usable))
    scores = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / (len(toxic) - toxic.sum() + 1))
    scores = np.where(usable & (in_toxic > 1), scores, -9.0)
    clean = np.flatnonzero(usable & (in_clean > 0))
    model = None
    for _ in range(rounds):
        # The two most telling words of each toxic text, unless clean texts have them as well.
        order = np.lexsort((-scores[number], text_of))
        order = order[toxic[text_of[order]] > 0]
        rank = np.arange(len(order)) - np.searchsorted(text_of[order], text_of[order])
        chosen = number[order[(rank < 2) & (scores[number[order]] > 0)]]
        telling, times = np.unique(chosen[in_clean[chosen] * 20 < in_toxic[chosen]], return_counts=True)
        if not len(telling):
            break
        hard = clean[np.argsort(-scores[clean])[:3000]]
        other = np.setdiff1d(np.union1d(hard, rng.choice(clean, min(len(clean), 6000), replace=False)), telling)
        sample = np.concatenate([telling, other])
        signs = np.where(np.arange(len(sample)) < len(telling), 1.0, -1.0)
        weights = np.concatenate([np.sqrt(times) / np.sqrt(times).sum(), np.full(len(other), 2 / max(1, len(other)))])
        landmarks = np.concatenate([telling[np.argsort(-times)[:LANDMARKS // 2]], rng.choice(other, min(len(other), LANDMARKS // 2), replace=False)])
        model = _nystrom(words, sample, landmarks, signs, weights)
        scores = model.words(words)
    if model is None:
        return train([], toxic[:0].tolist())
    starts = np.searchsorted(text_of, np.arange(len(texts)))
    model.slopes, model.offset = _calibrated(_worst_two(scores[number], starts), toxic)
    return model


def _nystrom(words: Words, sample: np.ndarray, landmarks: np.ndarray, signs: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Fit the machine in the space that the landmarks span, and fold it back into triple weights."""
    held = words.take(np.concatenate([sample, landmarks]))
    vectors = [held.features(len(sample) + i) for i in range(len(landmarks))]
    kernel = np.stack([held.dot(vector) for vector in vectors], 1).astype(float)
    values, axes = np.linalg.eigh(kernel[len(sample):])
    kept = values > 1e-4 * values.max()
    whiten = axes[:, kept] / np.sqrt(values[kept])
    fitted = _support_vectors(kernel[:len(sample)] @ whiten, signs, weights)
    shares = whiten @ fitted[:-1]
    triples = sum((np.float32(share) * vector for share, vector in zip(shares, vectors)), np.zeros(_ALPHABET ** 3, np.float32))
    return ToxicityModel(triples, float(fitted[-1]), np.zeros(2), 0.0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back for testing: its id's CRC-32 leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents that are not held out.

    The sample takes up to ``SAMPLE_ROWS`` texts and ``SAMPLE_CHARS`` characters in
    the order of a hash of the id, half of them of each label; characters that one
    label leaves go to the other. A text that does not fit is passed over. Rows
    without an id, text or label are left out, and repeated rows count once.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(F.col(doc_id)))
             .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"), F.xxhash64(doc_id).alias("draw")).distinct())
    texts = (documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
             .select("id", "text", F.xxhash64("text").alias("print")))
    sizes = texts.select("id", "print", F.length("text").alias("size")).where(F.col("size") <= SAMPLE_CHARS // 2).join(known, "id").distinct()
    drawn = [sizes.where(F.col("toxic") == kind).orderBy("draw", "id", "print").limit(SAMPLE_ROWS // 2).collect() for kind in (0, 1)]
    chosen, room = [], SAMPLE_CHARS // 2
    for rows in sorted(drawn, key=lambda rows: sum(row["size"] for row in rows)):
        for row in rows:
            if row["size"] <= room:
                room -= row["size"]
                chosen.append((row["id"], row["print"], row["toxic"]))
        room += SAMPLE_CHARS // 2
    sample = documents.sparkSession.createDataFrame(chosen, sizes.select("id", "print", "toxic").schema)
    found = texts.join(F.broadcast(sample), ["id", "print"]).dropDuplicates(["id", "print", "toxic"]).select("text", "toxic").collect()
    found.sort()
    return train([row[0] for row in found], [row[1] for row in found])


def toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A score from 0 to 1 for every whole text: ``doc_id``, ``score`` and ``predicted`` (1 from the threshold on).

    Null and empty texts have no words and get the lowest score there is. Repeated
    rows each get their row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.batches_by_size(batch, "text"):
                yield pa.record_batch([rows.column(0), pa.array(shared.value.texts(rows.column(1)).astype(float))], names=["id", "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    scored = (documents.select(F.col(doc_id).alias("id"), F.concat(F.lit(" "), F.coalesce(text, F.lit(""))).alias("text"))
              .mapInArrow(score, f"id {kind}, score double"))
    return scored.select(F.col("id").alias(doc_id), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not called toxic, in the columns they came with."""
    rows = keyed(documents)
    return without(rows, toxicity(rows, fit(rows, labels, doc_id, text), ROW, text).where("predicted = 1"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, with a mark on those whose labels were kept from training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    scored = toxicity(documents, fit(documents, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
