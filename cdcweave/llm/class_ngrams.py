"""Language-model scores from Brown's class-based bigrams.

Every training word belongs to a class. The chance of a word after another is the
chance of its class after the other's class, times the word's share of its class.

Exchange clustering finds the classes. Word bigrams are counted once. In each round
a word looks at the classes its neighbours are in now and moves to the class under
which the class bigrams make those neighbours likeliest. Half of the words move at
once, against the class bigrams of the round before. If all did, groups of words
would keep changing places.

The rounds are for common words, those that make up a millionth of the corpus or
more. There are a million of them at most, whatever the size of the corpus, so their
numbers and classes can be sent around. All rarer words are placed once, after the
rounds and by the same rule. None of them can be a hot key, so they are matched with
their places in the texts by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.frames import stored

#: Word classes that the exchange fills.
CLASSES = 48
#: The class of a text's end, and that of words without a class.
ENDS, UNPLACED = CLASSES, CLASSES + 1
#: Classes that a neighbour can be in.
SIDES = CLASSES + 2
#: A common word is at least one token in so many. This bounds their number.
COMMON = 1 << 20
#: Rounds of the exchange.
ROUNDS = 6
#: Characters of text in a chunk, about.
CHUNK_CHARS = 12_000_000
#: Taken from each word's count to make room for unseen words.
DISCOUNT = 0.5
#: Neighbours that each class is given beforehand, spread as in the whole corpus.
PRIOR = 50

#: The fingerprint that stands for the end of a text. It is the smallest, so the end is common word 0.
END = np.uint64(0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's words and its end, and the n + 1 offsets of the texts."""
    data, offsets = tx.string_buffers(column)
    data = tx.LOWER[data]
    starts, ends, bounds = tx.word_spans(data, offsets, tx.BLANKS)
    return np.insert(tx.fingerprints(data, starts, ends), bounds[1:], END), bounds + np.arange(len(bounds))


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.diff(np.append(heads, len(keys)))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of an array as a binary column, one for each row."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column in one array, and the n + 1 offsets of its rows."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    size = np.dtype(kind).itemsize
    return np.frombuffer(values.tobytes(), kind), (offsets - offsets[0]) // size


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in tx.batches_by_size(batch, "text", 8 << 20):
            words, counts = _counted(_tokens(rows.column("text"))[0])
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _common_words(counts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The common words' fingerprints in ascending order, the end first, and their counts."""
    found = counts.where((F.col("n") * COMMON >= total) | (F.col("word") == int(END))).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    return (words[order], n[order]) if len(words) else (np.array([END]), np.zeros(1, np.int64))


def _numbers(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each word's place among the common words; their count for all others."""
    at = np.minimum(np.searchsorted(common, words), len(common) - 1)
    return np.where(common[at] == words, at, len(common))


def _neighbours(training: DataFrame, common: np.ndarray) -> DataFrame:
    """The neighbours of each common word: ``word`` (its number) and ``beside``.

    An entry holds 1 bit for the side (1: behind), 21 for the neighbour's number and
    41 for how often they meet. A word has two entries for each common word at most.
    """
    shared = training.sparkSession.sparkContext.broadcast(common)

    def bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.batches_by_size(batch, "text", 8 << 20):
                own = _numbers(_tokens(rows.column("text"))[0], shared.value)
                # What comes before a text is the end of another.
                pairs, n = _counted((np.append(0, own[:-1]) << 21) | own)
                yield pa.record_batch([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    counted = training.mapInArrow(bigrams, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    before, behind = F.shiftright("pair", 21), F.col("pair").bitwiseAND((1 << 21) - 1)
    sides = F.array(F.struct(behind.cast("int").alias("word"), (F.shiftleft(before, 41) + F.col("n")).alias("beside")),
                    F.struct(before.cast("int").alias("word"), (F.shiftleft(behind + (1 << 21), 41) + F.col("n")).alias("beside")))
    return counted.select(F.inline(sides)).where(F.col("word") < len(common)).groupBy("word").agg(F.collect_list("beside").alias("beside"))


def _affinity(counts: np.ndarray) -> np.ndarray:
    """Log chance of each class before and behind a word of each class."""
    counts = counts.reshape(CLASSES, 2, SIDES)
    overall = counts.sum(0) + 1
    smooth = counts + PRIOR * overall / overall.sum(1, keepdims=True)
    return np.log(smooth / smooth.sum(2, keepdims=True)).reshape(CLASSES, 2 * SIDES)


def _exchange(neighbours: DataFrame, frequency: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the common words, and the affinity of the classes.

    The most frequent words start with a class each; all others have none until the
    first round. From then on, words with even and odd numbers move in turn.
    """
    spark = neighbours.sparkSession
    classes = np.full(len(frequency) + 1, UNPLACED, np.uint8)
    first = 1 + np.argsort(-frequency[1:], kind="stable")[:CLASSES]
    classes[first] = np.arange(len(first))
    classes[0] = ENDS
    affinity = None
    for number in range(rounds + 1):
        shared = spark.sparkContext.broadcast((classes, affinity))

        def move(batches: Iterable[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            classes, affinity = shared.value
            total = np.zeros((SIDES, 2 * SIDES), np.int64)
            for batch in batches:
                word, lists = batch.column("word").to_numpy(), batch.column("beside")
                row = np.repeat(np.arange(len(word)), np.diff(lists.offsets.to_numpy()))
                entries = lists.flatten().to_numpy().view(np.uint64)
                side = (entries >> np.uint64(62)).astype(np.int64) * SIDES + classes[(entries >> np.uint64(41)).astype(np.int64) & ((1 << 21) - 1)]
                times = (entries & np.uint64((1 << 41) - 1)).astype(np.float64)
                seen = np.bincount(row * 2 * SIDES + side, times, len(word) * 2 * SIDES).reshape(-1, 2 * SIDES)
                own = classes[word]
                if affinity is not None:
                    stays = (word == 0) | ((own != UNPLACED) & ((word + number) % 2 == 0))
                    own = np.where(stays, own, (seen @ affinity.T).argmax(1))
                    yield pa.record_batch([pa.array(-1 - word.astype(np.int64)), pa.array(own.astype(np.int64))], names=["key", "n"])
                np.add.at(total, own, seen.astype(np.int64))
            cells = np.flatnonzero(total)
            yield pa.record_batch([pa.array(cells), pa.array(total.ravel()[cells])], names=["key", "n"])

        # Keys below 0 stand for words and carry their new class; the others are cells of the class bigrams.
        found = neighbours.mapInArrow(move, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
        key, n = found["key"].to_numpy(), found["n"].to_numpy()
        classes = classes.copy()
        classes[-1 - key[key < 0]] = n[key < 0]
        total = np.zeros(SIDES * 2 * SIDES)
        total[key[key >= 0]] = n[key >= 0]
        affinity = _affinity(total[:CLASSES * 2 * SIDES])
    return classes[:-1], affinity


def _place_rare(coded: DataFrame, affinity: np.ndarray) -> DataFrame:
    """Count and class of each rare training word: ``word``, ``n`` and ``class``."""
    shared = coded.sparkSession.sparkContext.broadcast(affinity)

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, _ = _unpacked(batch.column("classes"), np.uint8)
            words, _ = _unpacked(batch.column("rare"), np.int64)
            at = np.flatnonzero(own == UNPLACED)
            around = np.concatenate([[ENDS], own]).astype(np.int32)
            # A text ends with its end, so a rare word always has something behind it.
            yield pa.record_batch([pa.array(words), pa.array(around[at] * SIDES + around[at + 2])], names=["word", "sides"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = (shared.value[:, :SIDES, None] + shared.value[:, None, SIDES:]).reshape(CLASSES, -1).T
        for batch in batches:
            lists = batch.column("sides")
            starts = lists.offsets.to_numpy()[:-1] - lists.offsets.to_numpy()[0]
            sides, n = (lists.flatten().field(k).to_numpy() for k in (0, 1))
            if len(starts):
                best = np.add.reduceat(both[sides] * n[:, None], starts).argmax(1)
                yield pa.record_batch([batch.column("word"), pa.array(np.add.reduceat(n, starts)), pa.array(best.astype(np.int32))], names=["word", "n", "class"])

    # One shuffle by word serves both groupings; rare words cannot be hot keys.
    met = coded.where("not held_out").select("classes", "rare").mapInArrow(places, "word long, sides int").repartition("word")
    return (met.groupBy("word", "sides").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(F.collect_list(F.struct("sides", "n")).alias("sides"))
            .mapInArrow(settle, "word long, n long, class int"))


def class_ngram_scores(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """The log10 probability of every whole text under class bigrams learned from those not held out.

    Tokens are the words of a text, without ASCII white space and with A-Z
    lower-cased, and then one end; a null text has the end alone. Columns:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (word frequencies alone, with one added to each
    count) and ``score``. Repeated rows each count and get their row; other columns
    are ignored. If nothing is there to learn from, every token is unseen.
    """
    spark, kind = documents.sparkSession, documents.schema[doc_id].dataType.simpleString()
    source = documents.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    training = source.where(~held_out(F.col("id"))).select("text")
    counts = stored(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common, frequency = _common_words(counts, total)
    classes, affinity = _exchange(stored(_neighbours(training, common), "neighbours"), frequency, rounds)

    chars = source.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    chunks = max(1, -(-chars // CHUNK_CHARS))
    lexicon = spark.sparkContext.broadcast((common, frequency, classes))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequency, classes = lexicon.value
        # Behind the common words comes an entry for all others, which are looked up later.
        own = np.append(np.where(frequency > 0, classes, UNPLACED), UNPLACED).astype(np.uint8)
        base = np.append(np.where(frequency > 0, np.log10((frequency + 1) / (total + distinct + 1)), 0), 0)
        weight = np.append(np.log10((frequency - DISCOUNT).clip(DISCOUNT)), 0)
        weight[0] = 0
        for batch in batches:
            for rows in tx.batches_by_size(batch, "text", 2 << 20):
                words, bounds = _tokens(rows.column("text"))
                at = _numbers(words, common)
                coded, starts = own[at], bounds[:-1]
                rare = coded == UNPLACED
                yield pa.record_batch([
                    rows.column("id"), rows.column("held_out"), rows.column("chunk"), _packed(coded, bounds),
                    _packed(words[rare], np.append(0, np.cumsum(rare))[bounds]), pa.array(np.add.reduceat(base[at], starts)), pa.array(np.add.reduceat(weight[at], starts)),
                ], names=["id", "held_out", "chunk", "classes", "rare", "base_score", "weight"])

    # Rows are dealt by chance, so that no id or text can fill a chunk. The table keeps what was drawn.
    dealt = source.select("id", held_out(F.col("id")).alias("held_out"), (F.rand() * chunks).cast("int").alias("chunk"), "text")
    coded = stored(dealt.mapInArrow(code, f"id {kind}, held_out boolean, chunk int, classes binary, rare binary, base_score double, weight double"), "coded", "zstd")
    rare = stored(_place_rare(coded, affinity), "rare")

    def rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = _unpacked(batch.column("rare"), np.uint64)
            chunk = np.repeat(batch.column("chunk").to_numpy(), np.diff(bounds))
            for one in tx.distinct(chunk):
                held = tx.distinct(words[chunk == one])
                yield pa.record_batch([pa.array(np.full(len(held), one, np.int32)), pa.array(held.view(np.int64))], names=["chunk", "word"])

    def look_up(texts: pa.Table, entries: pa.Table) -> pa.Table:
        order = np.argsort(entries["word"].to_numpy().view(np.uint64))
        known, n, found = (np.append(entries[c].to_numpy()[order], last) for c, last in (("word", -1), ("n", 0), ("class", UNPLACED)))
        known = known.view(np.uint64)
        out = []
        for rows in texts.to_batches():
            own, bounds = _unpacked(rows.column("classes"), np.uint8)
            words, _ = _unpacked(rows.column("rare"), np.uint64)
            at = np.searchsorted(known, words)
            at = np.where(known[at] == words, at, len(n) - 1)
            places, own = np.flatnonzero(own == UNPLACED), own.copy()
            own[places] = found[at]
            base, weight = np.zeros(len(own)), np.zeros(len(own))
            base[places] = np.log10((n[at] + 1) / (total + distinct + 1))
            # Unseen words share their mass as if there were as many as seen ones.
            weight[places] = np.where(n[at] > 0, np.log10((n[at] - DISCOUNT).clip(DISCOUNT)), -np.log10(distinct + 1))
            starts = bounds[:-1]
            out.append(pa.record_batch([
                rows.column("id"), rows.column("held_out"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat((own != UNPLACED).astype(np.int64), starts)),
                pa.array(rows.column("base_score").to_numpy() + np.add.reduceat(base, starts)),
                pa.array(rows.column("weight").to_numpy() + np.add.reduceat(weight, starts)), _packed(own, bounds),
            ], names=["id", "held_out", "n_tokens", "n_known", "base_score", "weight", "classes"]))
        schema = pa.schema([("id", texts.schema.field("id").type), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                            ("base_score", pa.float64()), ("weight", pa.float64()), ("classes", pa.binary())])
        return pa.Table.from_batches(out).cast(schema) if out else schema.empty_table()

    needed = coded.select("chunk", "rare").mapInArrow(rare_words, "chunk int, word long").join(rare, "word")
    placed = stored(coded.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(
        look_up, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, weight double, classes binary"), "classes", "zstd")

    sizes = np.zeros((CLASSES + 1, 2))
    np.add.at(sizes, classes[frequency > 0], np.stack([frequency, np.ones(len(frequency))], 1)[frequency > 0])
    for number, tokens, words in rare.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[number] += tokens, words
    moves = spark.sparkContext.broadcast(_transitions(placed.where("not held_out"), sizes))

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, bounds = _unpacked(batch.column("classes"), np.uint8)
            before = np.append(np.uint8(ENDS), own[:-1])
            before[bounds[:-1]] = ENDS
            scores = batch.column("weight").to_numpy() + np.add.reduceat(moves.value[before, own], bounds[:-1]) if batch.num_rows else np.zeros(0)
            yield pa.record_batch([*batch.columns[:5], pa.array(scores)], names=[*batch.schema.names[:5], "score"])

    scored = (placed.select("id", "held_out", "n_tokens", "n_known", "base_score", "weight", "classes")
              .mapInArrow(follow, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(doc_id), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _transitions(placed: DataFrame, sizes: np.ndarray) -> np.ndarray:
    """Log10 chance of each class after each class, over the size of the class; the last row and column are unseen words.

    Every class hands on a part of its chance to unseen words, by the share that
    discounting took from its own words.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIDES * SIDES, np.int64)
        for batch in batches:
            own = _unpacked(batch.column("classes"), np.uint8)[0].astype(np.int64)
            total += np.bincount(np.append(ENDS, own[:-1])[:len(own)] * SIDES + own, minlength=len(total))
        where = np.flatnonzero(total)
        yield pa.record_batch([pa.array(where), pa.array(total[where])], names=["move", "n"])

    counts = np.zeros(SIDES * SIDES)
    for move, times in placed.select("classes").mapInArrow(count, "move long, n long").groupBy("move").agg(F.sum("n")).collect():
        counts[move] = times
    counts = counts.reshape(SIDES, SIDES)[:-1, :-1]
    overall = (counts.sum(0) + 1) / (counts.sum() + len(counts))
    chance = (counts + 5 * overall) / (counts.sum(1, keepdims=True) + 5)
    free = DISCOUNT * sizes[:, 1] / sizes[:, 0].clip(1)  # what discounting leaves of each class
    free[ENDS] = 0
    out = np.zeros((SIDES, SIDES))
    out[:-1, :-1], out[:-1, -1] = chance, (chance * free).sum(1)
    out[-1] = (sizes[:, 1] / max(1, sizes[:, 1].sum())) @ out[:-1]
    out = np.log10(out.clip(1e-12))
    out[:, :CLASSES] -= np.log10(sizes[:CLASSES, 0].clip(1))
    return out


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The class-bigram score of every document, next to that of plain word frequencies."""
    return class_ngram_scores(spark.read.parquet(f"{root}/documents.parquet"))
