"""The corpus operators against plain restatements, on small rows built here."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from cdcweave.llm import (benchmark_overlap, byte_bpe, class_ngrams, exact_dedup, main_text, near_dedup, pseudonyms, token_coder, token_files,
                          toxicity, url_filter)

SCHEMA = "doc_id long, text string, n_hit string"  # n_hit: a column whose name clashes with a result's


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(rng, count, size=500):
    return " ".join(f"w{rng.integers(size)}" for _ in range(count))


ODD = [None, "", "  \t\n", "a", "A  b\nc", "é è ü", "x" * 5000, "tab\tand\x0bmore", "漢字 かな 👍🏽", "\x1c a \x85 b  c"]


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_bpe_equals_the_public_tokeniser_and_decodes(spark, bpe):
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = [*ODD, "don't I'LL <|endoftext|> 12 345,6!!", " lead", "trail  "]
    encoded = byte_bpe.encode_documents(documents(spark, texts), bpe)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_documents(encoded, bpe).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert {table[key] for key in keys} == set(range(3000))


def test_exact_duplicates_with_and_without_digest_collisions(spark):
    texts = [*ODD, "a", "A b c", None, "same  text", "same\ntext"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for digest in (exact_dedup.sha256, lambda text: text.substr(1, 0)):  # the second gives all texts one digest
        found = exact_dedup.duplicate_groups(documents(spark, texts), digest=digest)
        assert {r[0]: tuple(r)[1:4] for r in found.collect()} == expected
    kept = exact_dedup.deduplicate(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "n_hit"] and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = list(ODD)
    for _ in range(12):  # chains of edits, so that components hold more than direct links
        own = sentence(rng, 120).split()
        for _ in range(6):
            own[rng.integers(len(own))] = "edit"
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set())
    root = list(range(len(texts)))
    for _ in range(10):  # enough passes for labels to cross any chain
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_dedup.near_duplicates(documents(spark, texts), near=near_dedup.Similarity(shingle=3, percent=85))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_stages_drop_rows_not_ids(spark):
    rng = np.random.default_rng(9)
    near = sentence(rng, 100)
    one, two, item = sentence(rng, 50), sentence(rng, 50), sentence(rng, 50)
    rows = lambda *pairs: spark.createDataFrame([(i, text, "x") for i, text in pairs], SCHEMA)
    left = lambda frame: sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)
    # Rows landed twice, copies without an id, and different texts that share an id.
    copies = rows((5, one), (5, one), (None, one), (3, two), (None, two), (3, item), (None, item + " a"))
    assert left(exact_dedup.deduplicate(copies)) == sorted([(5, one), (3, two), (3, item), (None, item + " a")], key=str)
    alike = rows((9, near), (7, near + " a"), (7, near + " a"), (None, near + " b"), (7, one), (None, two), (None, ""), (None, ""))
    assert left(near_dedup.drop_near_duplicates(alike)) == sorted([(7, near + " a"), (7, one), (None, two), (None, ""), (None, "")], key=str)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(benchmark_overlap.decontaminate(rows((1, item), (1, one), (None, item), (None, two)), benchmark)) == [(1, one), (None, two)]
    # Made-up insults, so that the test holds no real ones.
    texts = [(i, sentence(rng, 60, 3000) + (" you blorgnak snivvert" if i % 4 == 0 else "")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    more = [(None, "you blorgnak snivvert"), (1, "you blorgnak snivvert"), (None, one)]
    assert left(toxicity.drop_toxic(rows(*texts, *more), labels)) == sorted([*(row for row in texts if row[0] % 4), (None, one)], key=str)


def test_benchmark_overlap_equals_window_search(spark):
    rng = np.random.default_rng(4)
    items = [(1, sentence(rng, 30)), (2, "Short ITEM here"), (3, None), (4, "..."), (10, sentence(rng, 13))]
    texts = [*ODD, "a short, item: here b", f"{sentence(rng, 40)} {items[0][1][20:]} {items[0][1]}", f"{items[4][1]} {sentence(rng, 400)}"]
    windows = {}
    for item, text in items:
        own = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for i in range(max(1, len(own) - 12)) if own else ():
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, held = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), set(), set()
        for window, ids in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    held |= ids
        expected[i] = (len(own), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 50):  # one block, and one item per block
        found = benchmark_overlap.benchmark_overlap(documents(spark, texts), benchmark, block_chars=size)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == expected
    assert expected[11][1] > 13 and not expected[12][3]


def test_benchmark_size_changes_no_result(spark):
    rng = np.random.default_rng(10)
    items = [sentence(rng, 20) for _ in range(3)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, items[0])], "item_id long, text string").coalesce(1)
    # Repeated rows, rows without an id, and different texts that share an id.
    pairs = [(1, items[0]), (1, items[0]), (1, "a b c"), (None, items[1]), (None, "d"), (None, None), (2, f"{items[2]} x {items[0]}")]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    one, many = (sorted(map(repr, benchmark_overlap.benchmark_overlap(docs, benchmark, block_chars=size).collect())) for size in (1 << 20, 50))
    assert one == many and len(one) == len(pairs)


def test_language_model_counts_and_gain_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    # Two invented languages: a word's neighbours are of its own.
    texts = [*ODD, *(" ".join(f"{'ab'[i % 2]}{int(rng.zipf(1.3)) % 400}" for _ in range(200)) for i in range(300))]
    found = {r.doc_id: r for r in class_ngrams.class_ngram_scores(documents(spark, texts)).collect()}
    tokens = {i: [*words(text), None] for i, text in enumerate(texts)}
    kept = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(word for i, own in tokens.items() if not kept[i] for word in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(np.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own)
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (kept[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base)
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)


def test_words_move_to_the_class_that_makes_their_neighbours_likeliest(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"{'ab'[i % 2]}{int(rng.zipf(1.3)) % 90}" for _ in range(60)) for i in range(80)]
    own = {word: int(class_ngrams._tokens(pa.array([word]))[0][0]) for text in texts for word in text.split()}
    common = np.array(sorted([0, *own.values()]), np.uint64)
    number = {word: int(np.searchsorted(common, np.uint64(mark))) for word, mark in own.items()}
    bigrams = Counter()
    for text in texts:
        line = [0, *(number[word] for word in text.split()), 0]
        bigrams.update(zip(line, line[1:]))
    frequency = np.array([sum(n for (_, behind), n in bigrams.items() if behind == word) for word in range(len(common))])

    neighbours = class_ngrams._neighbours(documents(spark, texts).select("text"), common).cache()
    earlier, now, later = (class_ngrams._exchange(neighbours, frequency, rounds)[0].tolist() for rounds in (1, 2, 3))
    assert later[0] == class_ngrams.ENDS and max(later[1:]) < class_ngrams.CLASSES

    # Class bigrams: how often each class stands before (0) and behind (1) the words of a class.
    beside, overall, sizes = Counter(), Counter(), Counter()
    for (before, behind), n in bigrams.items():
        for word, side, other in ((behind, 0, before), (before, 1, behind)):
            if word:
                beside[now[word], side, earlier[other]] += n
                overall[side, earlier[other]] += n
                sizes[now[word], side] += n
    totals = [sum(overall[side, c] + 1 for c in range(class_ngrams.SIDES)) for side in (0, 1)]

    def fit(word, to):
        score = 0
        for (before, behind), n in bigrams.items():
            for own_word, side, other in ((behind, 0, before), (before, 1, behind)):
                if own_word == word:
                    share = (overall[side, now[other]] + 1) / totals[side]
                    score += n * np.log((beside[to, side, now[other]] + class_ngrams.PRIOR * share) / (sizes[to, side] + class_ngrams.PRIOR))
        return score

    for word in range(1, len(common), 9):
        if word % 2:
            assert later[word] == now[word]
    for word in range(2, len(common), 12):
        assert fit(word, later[word]) == pytest.approx(max(fit(word, to) for to in range(class_ngrams.CLASSES)))


def test_language_model_places_rare_words_like_common_ones(spark, monkeypatch):
    rng = np.random.default_rng(9)
    texts = [*ODD, *(" ".join(f"{'ab'[i % 2]}{int(rng.zipf(1.3)) % 400}" for _ in range(200)) for i in range(300))]
    whole = {r.doc_id: r for r in class_ngrams.class_ngram_scores(documents(spark, texts)).collect()}
    # Only words that make up a fiftieth take part in the rounds; texts are dealt into many chunks.
    monkeypatch.setattr(class_ngrams, "COMMON", 50)
    monkeypatch.setattr(class_ngrams, "CHUNK_CHARS", 20_000)
    found = {r.doc_id: r for r in class_ngrams.class_ngram_scores(documents(spark, texts)).collect()}
    for i, row in found.items():
        assert row[:5] == whole[i][:5] and row.base_score == pytest.approx(whole[i].base_score)
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)


def test_language_model_scores_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "a b c", "x")] * 3 + [(7, "a b", "x")] * 2 + [(None, None, "x")]
    found = class_ngrams.class_ngram_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 4), (0, 4), (0, 4), (7, 3), (7, 3)]
    assert len({r.score for r in found}) == 3


def test_toxicity_finds_changed_insults(spark):
    rng = np.random.default_rng(6)
    # Made-up insults, so that the test holds no real ones.
    texts = [sentence(rng, 60, 3000) + (" you blorgnak snivvert" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.train(texts[:300], [int(i % 4 == 0) for i in range(300)])
    later = [*texts[300:], "such a blor-gnak and snivvverts", None, ""]
    found = {r.doc_id: r.predicted for r in toxicity.toxicity(documents(spark, later), model).collect()}
    assert [found[i] for i in range(100)] == [int(i % 4 == 0) for i in range(100)]
    assert (found[100], found[101], found[102]) == (1, 0, 0)
    assert toxicity.toxicity(documents(spark, ["a"]), toxicity.train([], [])).first().predicted == 0


def test_toxicity_learns_from_both_labels_whatever_their_order_and_length(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 1000)
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: list(zip(texts, toxic)))
    # One text is longer than the whole sample; the clean ones come first and would fill it.
    texts = ["x" * 5000, *(f"{i:03d}" + "c" * 97 for i in range(60)), *(f"{i:03d}" + "t" * 17 for i in range(60))]
    labels = spark.createDataFrame([(i, int(i > 60)) for i in range(len(texts))], "doc_id long, toxic int")
    learned = toxicity.fit(documents(spark, texts).coalesce(1), labels)
    toxic = [text for text, label in learned if label]
    assert 20 <= len(toxic) <= 25 * 2 and all("t" in text for text in toxic)
    assert 5 <= len(learned) - len(toxic) and sum(len(text) for text, _ in learned) <= 1000


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://WWW.Example.NET/en/1", "http://example.com/de/", "http://notexample.com/de/", "http://x.org/fr", "http://x.org/fr/?a",
            "http://net", None, "no scheme", "http://net/#a"]
    rules = spark.createDataFrame(list(url_filter.DEFAULT_RULES.items()), "key string, verdict string")
    found = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"), 3: (None, "allow"), 4: (None, "allow"),
        5: ("org/fr/", "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("net/", "block")}


def test_pseudonyms_keep_format_and_can_be_undone():
    # Invented numbers: a card number that passes its check and one that does not.
    text = "4111 1111 1111 1111, 4111111111111112, +1 (377) 555-0271, 10.0.0.1, 300.1.1.1, 2024-02-29, 30.02.2024 and 4111-1111-1111-1111"
    names = pseudonyms.Pseudonyms(b"secret")
    new, count = names.rewrite(text)
    assert count == 5 and names.rewrite(new, back=True)[0] == text
    assert "4111111111111112" in new and "300.1.1.1" in new and "30.02.2024" in new
    first, last = new[:19], new[-19:]
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", last) and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", first)
    assert sorted(names.permute("card", i, 100) for i in range(100)) == list(range(100))


def test_pseudonyms_find_cards_beside_other_numbers():
    names = pseudonyms.Pseudonyms(b"secret")
    # An invented card number that passes its check.
    card = "4111 1111 1111 1111"
    new = names.rewrite(card)[0]
    for around in ("{} 12/26", "{} 123", "item 7 {}", "7 {} 12 26", "{} 5", "{} {}"):
        text = around.format(card, card)
        assert names.rewrite(text) == (around.format(new, new), around.count("{}"))
        assert names.rewrite(around.format(new, new), back=True)[0] == text
    dated, count = names.rewrite(f"{card} 2024-02-29")
    assert count == 2 and dated == f"{new} {names.rewrite('2024-02-29')[0]}"
    table = " ".join(str(i % 90) for i in range(500))
    assert names.rewrite(table) == (table, 0)


def test_main_text_keeps_the_article_only():
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/a>Menu</a></ul></nav>"
            "<div class=ad>Buy, now.</div><article><h1>Head &amp; line</h1><p><b>One, two.<br><p>Three <i>fo</i>ur, five. Six.</p><p>End.</p>"
            "<div class='comments'><p>First! Nice, nice.</p></div></article><footer>&copy; x</footer>")
    assert main_text.main_text(page) == "Head & line One, two. Three four, five. Six. End."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""


def test_main_text_survives_marks_and_omitted_tags():
    # Made-up pages.
    text = "<p>One, two<span class='ad'>Buy <span>it</span> now</span>, three.</p><a class=share href=/s>Share</a><p>Four, five. Six.</p>"
    expected = "One, two, three. Four, five. Six."
    for page in (f"<article>{text}</article>", f"<body class='has-sidebar comments-open'><div class=with-sidebar>{text}</div>",
                 f"<html><head><title>T</title><meta charset=utf-8><body>{text}", f"<head><title>T</title><div>{text}</div>",
                 f"<div class=content-sidebar-wrap><main class=widget>{text}<article class=post><article class=comment>Nice, nice.</article></article></main></div>",
                 text.replace("</a><p>", "<a href=/t></a><p>")):
        assert main_text.main_text(page) == expected


PROSE = ("One of them went home, and the others stayed.", "Nobody knew why, but it rained. Later, it stopped.", "So they left.")


@pytest.mark.parametrize("holder", ["div", "section", "td"])
def test_main_text_needs_no_telling_names(holder):
    menu, foot = "<ul><li>Home<li>About us<li>Contact</ul>", "<div>All rights held</div>"
    article = "<h1>A day out</h1>" + "".join(f"<p>{text}</p>" for text in PROSE)
    expected = " ".join(("A day out", *PROSE))
    apart = f"<div>{menu}</div><{holder}>{article}<ul><li>Short<li>List</ul></{holder}>{foot}"
    assert main_text.main_text(apart) == main_text.main_text(f"<body><div>{apart}</div>") == expected + " Short List"
    assert main_text.main_text(f"<{holder}>{menu}{article}{foot}</{holder}>") == expected


def test_main_text_reads_attributes_as_browsers_do():
    assert main_text.main_text("<p>See <a href=/it's>this</a>, <a title='a>b' href=\"c>d\">that</a>, <i a = 'x>y' b>all</i>.</p>") == "See this, that, all."


def test_main_text_of_unclosed_tags_takes_linear_time():
    start = time.perf_counter()
    assert main_text.main_text("<div>" * 100_000 + "x") == "x"
    assert main_text.main_text("<div>a" * 50_000) == " ".join("a" * 50_000)
    assert time.perf_counter() - start < 30


def test_page_texts_of_repeated_odd_and_missing_pages(spark):
    pages = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "<p>One, two.</p>" * 2, "x"), (4, "<p>" + "a, " * 500_000 + "</p>", "x")]
    table = spark.createDataFrame(pages, "page_id long, html string, main_text string")
    found = sorted((row.page_id, row.main_text) for row in main_text.extract(table).collect())
    assert found == [(1, ""), (1, ""), (2, ""), (3, "One, two. One, two."), (4, ("a, " * 500_000).strip())]
    assert main_text.extract(table.limit(0)).collect() == []


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(8)
    for ids in (np.zeros(0, int), np.array([7]), rng.integers(0, 50257, 5000), np.tile([1, 2, 50256], 3000)):
        assert (token_coder.decode(token_coder.encode(ids)) == ids).all()
    block = bytearray(token_coder.encode(np.arange(3000))[0])
    block[40] ^= 1
    with pytest.raises(ValueError):
        token_coder.decode([bytes(block)])


def test_token_files(spark, bpe, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as lines:
        token_files.write_tokens(documents(spark, ODD).orderBy("text"), lines.read(), f"{tmp_path}/tokens")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    expected, start = {}, 0
    for i, text in enumerate(ODD):
        ids = np.array([*plain.encode_ordinary(text or ""), token_files.END_ID], "<u4")
        expected[i], start = (start, len(ids), zlib.crc32(ids.tobytes())), start + len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.read_tokens(spark, f"{tmp_path}/tokens").collect()} == expected


def test_empty_tables(spark, bpe):
    none = documents(spark, ["a"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (byte_bpe.encode_documents(none, bpe), exact_dedup.duplicate_groups(none), near_dedup.near_duplicates(none),
                  benchmark_overlap.benchmark_overlap(none, benchmark), class_ngrams.class_ngram_scores(none)):
        assert found.count() == 0
    assert benchmark_overlap.benchmark_overlap(documents(spark, ["a b"]), benchmark).first().contaminated is False
    assert hashlib.sha256(b"").hexdigest() == byte_bpe.round_trip_digests(documents(spark, [None]), bpe).first().decoded_sha256
