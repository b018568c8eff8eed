"""Spelling variants, source divergence and licence notices against plain restatements, on small rows built here."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cdcweave.llm import license_scan, source_divergence, spelling_variants


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def variants(words, min_length, min_count, ratio):
    counts = {word: n for word, n in Counter(words).items() if word and len(word) >= min_length and n >= min_count}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {word: min(near[word], key=lambda other: (-counts[other], other), default=None) for word in counts}
    form = {word: other if other and counts[other] >= ratio * counts[word] else None for word, other in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("min_length", [2, 3, 6])
def test_spelling_variants_equal_all_pairs(spark, min_length):
    rng = np.random.default_rng(min_length)
    words = ["".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(400)]
    for word, n in (("weather", 60), ("wether", 9), ("wethr", 1), ("wheather", 2), ("x" * 3000, 2), ("x" * 2999, 20), ("y" + "x" * 2999, 1), ("x" * 1500 + "z" + "x" * 1499, 1)):
        words += [word] * n
    rows = [(word, 0) for word in [*words, None, ""]]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n int"), min_length, 1, 5)
    assert {row.word: tuple(row)[1:] for row in found.collect()} == variants(words, min_length, 1, 5)


def test_no_words_have_no_variants(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "ab 12")], "doc_id long, text string")
    occurring = spelling_variants.occurrences(documents)
    assert [tuple(row) for row in occurring.collect()] == [(3, "ab")]
    assert spelling_variants.spelling_variants(occurring).collect() == []


def divergence(rows, threshold, top):
    """The lists of ``source_divergence``, term by term in exact integers."""
    held, counts, result = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= threshold]

        def chances(own):
            total = sum(own[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (own[term] + 5) // total for term in kept}

        sources = {source: chances(own) for (other, source), own in counts.items() if other == lang}
        usual = chances(sum((own for (other, _), own in counts.items() if other == lang), Counter()))
        for source, own in sources.items():
            pairs = [(-sum(abs(own[term] - theirs[term]) for term in kept), item) for item, theirs in sources.items() if item != source]
            terms = [(usual[term] - own[term], term) for term in kept if counts[lang, source][term] and own[term] > usual[term]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return result


def test_source_divergence_equals_plain_counts(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["a", "An", "anna", "annals", "annalist", "über", "Éa", "Œuvre", "x" * 70, "x" * 70 + "y", *(f"t{chr(97 + i)}" for i in range(20))]
    rows = [(str(rng.choice(["en", "de"])), f"s{rng.integers(4)}", " ".join(rng.choice(vocabulary, 12))) for _ in range(200)]
    rows += [(None, None, None), ("en", "bare", ""), ("en", None, "anna " * 50), ("fr", "s1", "seul"), ("fr", "s2", "12 34"), rows[0], rows[0]]
    table = spark.createDataFrame([(*row, 7, 7) for row in rows], "lang string, source string, text string, value int, rank int")
    found = source_divergence.source_divergence(table, threshold=30, top=3)
    assert sorted(map(tuple, found.collect())) == sorted(divergence(rows, 30, 3))
    assert source_divergence.source_divergence(table.limit(0)).collect() == []


def test_license_phrases_stand_word_for_word(spark):
    texts = [None, "", "under the MIT", "Under the\tMIT-License!", "under the mit license under the mit license", "cc by nc cc by nc by cc by nc",
             "Apache License, Version 2.0 under the mit licenses", "é under the mit license" + " word" * 300_000 + " cc by nc", "under the", "mit license"]
    table = spark.createDataFrame([(None if i == 3 else i // 2, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, labels string")
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(at, label) for label, phrase in license_scan.PHRASES for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected.append((None if i == 3 else i // 2, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    found = license_scan.license_notices(table)
    assert sorted((tuple(row)[:6] for row in found.collect()), key=str) == sorted(expected, key=str)
    assert license_scan.license_notices(table.limit(0)).collect() == []


def test_license_notices_may_differ_in_a_few_words(spark):
    notice = license_scan.NOTICES[0][1].split()
    edited = {"whole": notice, "missing": notice[:5] + notice[6:], "added": notice[:9] + ["now"] + notice[9:], "changed": [*notice[:12], "each", *notice[13:]],
              "half": notice[:len(notice) // 2], "shuffled": notice[::-1]}
    table = spark.createDataFrame([(name, "some words before " + " ".join(words) + " and after") for name, words in edited.items()], "doc_id string, text string")
    found = {row.doc_id: (row.labels, row.base_labels, round(row.score * len(notice))) for row in license_scan.license_notices(table).collect()}
    most = len(notice)
    assert found == {"whole": ("mit", "", most), "missing": ("mit", "", most - 1), "added": ("mit", "", most - 1), "changed": ("mit", "", most - 1),
                     "half": ("", "", 0), "shuffled": ("", "", 0)}
