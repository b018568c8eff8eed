"""Licence notices in documents, found by diagonal voting.

Every run of three words in the documents is joined with the places where the known
notices hold the same words. A hit votes for a diagonal: where the notice would begin
in the document. A verbatim notice gives all its votes to one diagonal; an added or
missing word moves the rest to a neighbouring one. So votes of neighbouring diagonals
count together, the strongest of them stands for all, and the words there are compared
with the notice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cdcweave.llm import text as tx
from cdcweave.llm.frames import BROADCAST_IDS, ROW, keyed, stored

#: Phrases that name a licence, and its label.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Openings of well-known licence notices; some words may differ.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
)

#: Words in a run that is joined.
GRAM = 3
#: One word in so many may be added, missing or replaced in a notice.
TOLERANCE = 5


@dataclass(frozen=True)
class Template:
    """Words to look for, the label they earn and how many of them may differ."""

    label: str
    words: tuple[bytes, ...]
    edits: int
    base: bool


def _templates(phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> list[Template]:
    found = []
    for base, texts in ((True, phrases), (False, notices)):
        for label, text in texts:
            words = _Words(pa.array([text])).between(0, 0, None)
            if len(words) < GRAM:
                raise ValueError(f"a notice needs at least {GRAM} words: {text!r}")
            found.append(Template(label, words, 0 if base else len(words) // TOLERANCE, base))
    return found


class _Words:
    """The words of some texts as byte spans, with A-Z in lower case."""

    def __init__(self, column: pa.Array):
        data, offsets = tx.string_buffers(column)
        self.data = tx.LOWER[data]
        self.starts, self.ends, self.bounds = tx.word_spans(self.data, offsets, tx.NOT_ALPHANUMERIC)

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, first word (from 0) and fingerprint of every run of ``GRAM`` words within a row."""
        words = tx.fingerprints(self.data, self.starts, self.ends)
        count = max(0, len(words) - GRAM + 1)
        keys = np.zeros(count, np.uint64)
        for k in range(GRAM):
            keys = tx.mix(keys + words[k:count + k])
        row = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        whole = row[:count] == row[len(words) - count:]
        row = row[:count][whole]
        return row, (np.arange(count)[whole] - self.bounds[row]), keys[whole]

    def between(self, row: int, start: int, end: int | None) -> tuple[bytes, ...]:
        """The words of a row from ``start`` up to ``end``, as far as there are any."""
        first, last = self.bounds[row], self.bounds[row + 1]
        stop = last if end is None else min(last, first + end)
        return tuple(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(first + max(0, start), stop))


def _grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in tx.batches_by_size(batch, "text", 2 << 20):
            row, position, gram = _Words(rows.column("text")).grams()
            yield pa.record_batch([rows.column(ROW).take(pa.array(row)), pa.array(position), pa.array(gram.view(np.int64))], names=[ROW, "position", "gram"])


def _candidates(rows: DataFrame, templates: list[Template]) -> DataFrame:
    """Places that may hold a template: row key, ``template`` and ``start``, the first word it would have there."""
    places = []
    for number, template in enumerate(templates):
        _, position, gram = _Words(pa.array([b" ".join(template.words).decode()])).grams()
        # Each differing word spoils up to GRAM runs.
        needed = max(1, len(position) - GRAM * template.edits)
        places += [(int(key), number, int(at), needed) for at, key in zip(position, gram.view(np.int64))]
    places = rows.sparkSession.createDataFrame(places, "gram long, template int, at long, needed int")
    hits = rows.mapInArrow(_grams, f"{ROW} long, position long, gram long").join(F.broadcast(places), "gram")
    diagonals = hits.groupBy(ROW, "template", "needed", (F.col("position") - F.col("at")).alias("start")).agg(F.count(F.lit(1)).alias("votes"))
    slack = max(template.edits for template in templates)
    near = Window.partitionBy(ROW, "template").orderBy("start").rangeBetween(-slack, slack)
    merged = diagonals.withColumns({"together": F.sum("votes").over(near), "most": F.max("votes").over(near)})
    return merged.where("together >= needed AND votes = most").select(ROW, "template", "start")


def _differing(words: tuple[bytes, ...], around: tuple[bytes, ...]) -> int:
    """The fewest words to add, drop or replace so that ``words`` stand consecutively in ``around``."""
    costs = [0] * (len(around) + 1)
    for number, word in enumerate(words, 1):
        last, costs = costs, [number]
        for place, other in enumerate(around):
            costs.append(min(last[place] + (word != other), last[place + 1] + 1, costs[place] + 1))
    return min(costs)


def _verified(batches: Iterable[pa.RecordBatch], templates: list[Template]) -> Iterator[pa.RecordBatch]:
    """Counts, places and labels of each document, after a look at the words of every candidate."""
    for batch in batches:
        for rows in tx.batches_by_size(batch, "text", 2 << 20):
            words = _Words(rows.column("text"))
            found = []
            for row, held in enumerate(rows.column("held").to_pylist()):
                starts, base, labels, score = [], set(), set(), 0.0
                for place in held or ():
                    template, start = templates[place["template"]], place["start"]
                    size = len(template.words)
                    if template.edits:
                        differing = _differing(template.words, words.between(row, start - 2 * template.edits, start + size + 2 * template.edits))
                    else:
                        differing = 0 if words.between(row, start, start + size) == template.words else size
                    if differing <= template.edits:
                        labels.add(template.label)
                        score = max(score, 1 - differing / size)
                        if template.base:
                            starts.append(start)
                            base.add(template.label)
                found.append((len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
            yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(words.bounds)), *columns],
                                  names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def license_notices(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licences that each document names, one row per document row.

    ``phrases`` must stand word for word; ``notices`` may differ in one word of five. Both
    are pairs of label and text. Words are runs of letters, digits and non-ASCII
    characters; case counts for non-ASCII letters only. Columns: ``doc_id``, ``n_words``,
    ``n_base`` (places that hold a phrase), ``first_word`` and ``last_word`` (where the
    first and the last of them start, in words from 0), ``base_labels`` (of phrases),
    ``labels`` (of notices too) and ``score`` (the share of words that agree in the best
    match, 0 without one). A null text is an empty one; repeated rows and missing ids each
    have their own row; other columns are ignored.
    """
    templates = _templates(phrases, notices)
    kind = documents.schema[doc_id].dataType.simpleString()
    rows = keyed(documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    places = stored(_candidates(rows.select(ROW, "text"), templates), "places")
    held = places.groupBy(ROW).agg(F.collect_list(F.struct("template", "start")).alias("held"))
    if places.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        held = F.broadcast(held)
    joined = rows.join(held, ROW, "left").select("doc_id", "text", "held")
    return joined.mapInArrow(partial(_verified, templates=templates), f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                             "base_labels string, labels string, score double")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """The licences that the documents name."""
    return license_notices(spark.read.parquet(f"{root}/documents.parquet"))
