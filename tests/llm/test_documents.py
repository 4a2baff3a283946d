"""Corpus operators on small made-up documents, against plain versions of their definitions."""

from __future__ import annotations

import gc
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm import (
    bloom_scoring,
    co_training,
    jaccard_join,
    line_spread,
    mixing,
    piece_encoding,
    quality_rules,
    token_files,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, line string"
LABELS = "doc_id long, quality int, toxic int"
NOTICE = "all rights of this made up notice are reserved"


def _documents():
    """Made-up texts: exact and near copies, blank, null, very long and repeated rows."""
    draw = np.random.default_rng(5)
    words = np.array([a + b for a in ("ka", "lo", "mi", "Ra", "tü") for b in ("", "n", "sto", "vel,", "ri.")])
    long = " ".join(draw.choice(words, 60))
    texts = [" ".join(draw.choice(words, n)) + "\n" + NOTICE for n in draw.integers(8, 60, 30)]
    texts += [long, long, long + " once more", "  " + long.upper(), None, "", " \t\n", "one", "ONE", "a b c d", "x\x1fy 　z"]
    texts += ["no " * 3000, "b" * 5000]
    rows = [(i, t, "en", f"site{i % 12}" if i % 9 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, long, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(24)] + [(None, 1, None), (2, None, 1)], LABELS)


def _words(text, lower=True):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def test_components_equal_those_of_all_pairs(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = _words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min((d for (d, _), y in zip(rows, label) if x == y and d is not None), default=None) for x in label}
    expected = Counter((d, len(s), least[x]) for (d, _), s, x in zip(rows, sets, label))
    assert Counter(tuple(r) for r in jaccard_join.similar_documents(docs).collect()) == expected
    assert jaccard_join.one_of_each(docs).columns == docs.columns


def test_one_row_of_each_component_stays(spark):
    # Made-up copies: under one id, without an id, and of a text that only rows without an id have.
    a, b = " ".join("abcdefghij"), " ".join("klmnopqrst")
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (5, None)]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a), (None, b), (5, None)])


def test_duplicates_are_dropped_whatever_the_columns_are_called(spark):
    rows = [(777, 1, "x y z", "k"), (778, 2, "x y z", "l"), (779, 3, None, "m")]
    docs = spark.createDataFrame(rows, "_row long, doc_id long, text string, `a.b` string")
    assert sorted(map(tuple, jaccard_join.one_of_each(docs).collect())) == [rows[0], rows[2]]


def test_verdict_counts(docs, labels):
    found = Counter(tuple(r)[:7] for r in quality_rules.judge_documents(docs, labels).collect())
    expected = Counter()
    for doc_id, text, *_ in docs.collect():
        w = _words(text, lower=False)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        twice = {x for x, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, x in enumerate(windows) if x in twice for k in range(5)})
        lines = [x for x in (text or "").split("\n") if _words(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(w) < 10 or 100 * repeated > 20 * len(w)
        expected[doc_id, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), repeated, failed] += 1
    assert found == expected


def test_mix_reaches_its_targets(docs):
    rows = mixing.mixed_words(docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((r["doc_id"], len(_words(r["text"]))) for r in docs.collect())
    assert all(r["taken"] <= mixing.MAX_REPEATS * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(r["size"] for r in rows), abs=13)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mixed_words(docs.repartition(5)).collect()))


def test_spread_lines_survive_once(docs):
    texts = [r["text"] for r in line_spread.without_spread_lines(docs).collect()]
    assert len(texts) == docs.count() and sum(NOTICE in (t or "") for t in texts) == 1


def test_lines_are_cut_as_a_plain_count_says(spark):
    # Made-up lines of all lengths on 1 to 24 sites; some documents have a line twice or no site.
    draw = np.random.default_rng(9)
    spread = {f"line {i} {'x' * (i % 30)}".strip(): int(draw.integers(1, 25)) for i in range(80)} | {"Menu": 24, "Log in": 19, "A long line on ten sites": 10}
    texts = [[] for _ in range(50)]
    for line, sites in spread.items():
        for site in draw.permutation(24)[:sites]:
            texts[site + 24 * int(draw.integers(0, 2))].append(f" {line}\t")
    texts[0] += [" Menu", "", "  ", "Menu"]
    rows = [(i, "\n".join(t), f"site{i % 24}" if i < 48 else None) for i, t in enumerate(texts)]
    limit = lambda line: 20 if len(line) < 20 else 10
    seen, expected = set(), {}
    for i, text, _ in rows:
        kept = []
        for line in text.split("\n"):
            word = line.strip()
            if word not in seen or not word or spread[word] < limit(word):
                kept.append(line)
            seen.add(word)
        expected[i] = "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    assert {r["doc_id"]: r["text"] for r in line_spread.without_spread_lines(docs).collect()} == expected


def test_rows_of_a_large_family_meet_only_similar_sizes(spark, monkeypatch):
    # Made-up texts that all share their first words, so they are one family, of 20 to 400 words.
    monkeypatch.setattr(jaccard_join, "ROW_BLOCK", 8)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:n]) for n in range(20, 400, 3)]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sizes, expected = [n - 4 for n in range(20, 400, 3)], [0]
    for i in range(1, len(sizes)):
        expected.append(expected[-1] if 100 * sizes[i - 1] >= 80 * sizes[i] else i)
    assert [found[i] for i in range(len(texts))] == expected
    rows = spark.createDataFrame([(i, 0, i // 50) for i in range(1000)], "row long, family long, level long")
    blocks = jaccard_join.row_blocks(rows).collect()
    pairs = sum(b["blocks"] * (b["high"] - b["low"] + 1) for b in blocks)
    assert pairs < 0.2 * sum(b["blocks"] for b in blocks) ** 2


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect(), key=lambda r: (-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "")):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    stored = token_files.read_token_files(spark, token_files.write_token_files(docs, path, f"{scratch}/tokens"))
    assert sorted(map(tuple, token_files.token_digests(stored).collect()), key=lambda r: r[1]) == expected


def test_words_met_again_in_other_case_or_before_a_mark_are_encoded_once():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    # Made-up words; the last ones hold hidden bytes, a sharp s, a contraction, and marks alone.
    words = ["Harbour", "harbour,", "HARBOUR.", "Çà", "çà,", "à\u00ad", "ŁÓDŹ.", "łódź", "Straße.", "it's", ".", ",", "...", "a.,"]
    encoded = []

    class Model:
        def tokenize(self, letters):
            encoded.append(letters)
            return whole.model.tokenize(letters)

    class Counting:
        model = Model()
        encode_batch_fast = whole.encode_batch_fast

    found = token_files.word_encoder(Counting())(words + words[:3])
    assert [list(x) for x in found] == [whole.encode(w, add_special_tokens=False).ids for w in words + words[:3]]
    assert len(encoded) == len(set(encoded))


def test_new_words_are_encoded_without_collecting_garbage():
    collecting = []

    def encode(words):
        collecting.append(gc.isenabled())
        return [[len(word)] for word in words]

    text = np.frombuffer(b"one three one", dtype=np.uint8)
    ids, sizes = token_files.WordIds(encode)(text, np.array([0, len(text)]))
    assert (ids.tolist(), sizes.tolist(), collecting, gc.isenabled()) == ([3, 5, 3], [3], [False], True)


def test_base_scores_are_exact_and_the_model_learns(docs):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    texts = [(r["doc_id"], [*_words(r["text"]), None]) for r in docs.collect()]
    seen = Counter(w for i, t in texts if not held(i) for w in t)
    total = sum(seen.values()) + len(seen) + 1
    expected = sorted((str(i), sum(math.log10((seen[w] + 1) / total) for w in t)) for i, t in texts)
    rows = bloom_scoring.score_documents(docs).collect()
    found = sorted((str(r["doc_id"]), r["base_score"]) for r in rows)
    assert [x for x, _ in found] == [x for x, _ in expected]
    assert [x for _, x in found] == pytest.approx([x for _, x in expected])
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_scores_know_which_words_follow_each_other(spark):
    # Made-up texts; the letters right before the last word are the same in both.
    pairs = {"redsomething": "apple", "bluesomething": "melon"}
    texts = [f"{a} {b}" for a in pairs for b in pairs.values()]
    rows = [(None, f"{a} {b}") for a, b in pairs.items()] * 8
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2][:4]
    rows += zip(held, texts)
    found = {r["doc_id"]: r["score"] for r in bloom_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    right, wrong, also_wrong, also_right = (found[i] for i in held)
    assert min(right, also_right) > max(wrong, also_wrong) + 0.3


def _training_texts(docs):
    """Tokens of each text that is trained on, with None at its end."""
    rows = [(r["doc_id"], [*_words(r["text"]), None]) for r in docs.collect()]
    return [w for i, w in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2]


@pytest.mark.parametrize("most_bytes", [1 << 28, 2000])
def test_model_scores_equal_those_of_plain_rounded_counts(docs, most_bytes):
    # In one piece, and cut into cells, the filter must know all that was trained on.
    words, pairs = Counter(), Counter()
    for text in _training_texts(docs):
        words.update(text)
        pairs.update(zip([None, *text], text))
    total = sum(words.values()) + len(words) + 1

    def rounded(n):
        return n if n < 2 else 1.5 * 2 ** (n.bit_length() - 1) - 0.5

    def score(text):
        out = 0
        for a, b in zip([None, *text], text):
            alone, before = (rounded(words[b]) + 1) / total, rounded(words[a])
            out += math.log10(0.5 * min(rounded(pairs[a, b]), before) / before + 0.5 * alone if before else alone)
        return out

    rows = [(r["doc_id"], r["held_out"], r["score"]) for r in bloom_scoring.score_documents(docs, most_bytes).collect()]
    trained, expected = sorted(s for _, held, s in rows if not held), sorted(map(score, _training_texts(docs)))
    # A false hit takes a count for the next higher level, in all texts that have the word.
    assert trained == pytest.approx(expected, rel=0.03)
    assert sum(trained) == pytest.approx(sum(expected), rel=0.005)


def test_filter_grows_with_the_corpus_and_rarely_errs(spark):
    sizes = []
    for n in (2_000, 20_000):
        # Made-up texts of two words each; every pair occurs once.
        texts = spark.range(n).selectExpr("false AS held_out", "concat('a', id, ' b', id) AS text")
        words = bloom_scoring.count_words(texts)
        bits, *_ = part = bloom_scoring.read_part(bloom_scoring.fill_filter(texts, words, 1, 3), 1, 3)
        sizes.append(len(bits))
        assert 0.25 < np.unpackbits(bits).mean() < 0.32
        unknown = np.random.default_rng(1).integers(0, 1 << 48, 20_000, dtype=np.uint64)
        assert (bloom_scoring.probe_counts(part, unknown) > 0).mean() < 0.02
    assert sizes[1] > 9 * sizes[0]


def test_a_segment_of_the_filter_is_filled_in_little_memory():
    # Made-up pairs, as many as one task fills in at once, handed on by 20 tasks.
    keys = np.random.default_rng(3).integers(0, 1 << 48, bloom_scoring.SEGMENT_TOKENS, dtype=np.uint64)
    none = lambda some: np.zeros(len(some), dtype=np.int64)
    rows = [row for some in np.array_split(keys, 20) for row in bloom_scoring._blocks(none(some), some, none(some) + 1, 1)]
    block = pa.Table.from_batches(rows)
    tracemalloc.start()
    filled = bloom_scoring.fill_segment(block)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert filled["size"][0].as_py() > 11 * len(keys) and most < 80e6


def test_cells_of_the_filter_keep_within_their_bound():
    assert bloom_scoring.filter_groups(1000, 100, 1 << 20) == 1
    groups = bloom_scoring.filter_groups(10**10, 10**8, 1 << 28)
    assert bloom_scoring.BITS_PER_ENTRY / 8 * (10**10 / groups**2 + 2 * 10**8 / groups) <= 1 << 28


@pytest.mark.parametrize("chunk, group", [(70, 256), (70, 3), (40_000, 256)])
def test_pieces_equal_sentencepiece(docs, chunk, group):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    some = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    encoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(some, path, chunk, group), path).orderBy("doc_id", "chunk").collect()
    model = SentencePieceProcessor(model_file=path)
    for doc_id, text, *_ in some.collect():
        parts = [r for r in encoded if r["doc_id"] == doc_id]
        assert [i for r in parts for i in r["ids"]] == model.encode(text or "")
        assert "".join(r["text"] for r in parts) == (text or "")


def test_quality_scores_of_odd_rows(docs, labels):
    rows = co_training.score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)


def test_quality_statistics_cover_documents_outside_the_sample(spark, docs, labels, monkeypatch):
    # Made-up junk that no labelled document has, and no room for others in the sample.
    monkeypatch.setattr(co_training, "MAX_POOL", 0)
    junk = spark.createDataFrame([(100 + i, "zqxj " * 40, "en", "site1", 200, None) for i in range(30)], DOCS)
    grams = co_training.train_two_views(docs.unionByName(junk), labels).grams
    column = pa.array(["zqxj " * 40])
    assert co_training.text_features(column, grams).max() < -1


@pytest.mark.parametrize(
    "operator",
    [
        bloom_scoring.score_documents,
        jaccard_join.similar_documents,
        line_spread.without_spread_lines,
        mixing.mixed_words,
        lambda docs: quality_rules.judge_documents(docs, docs.sparkSession.createDataFrame([], LABELS)),
        lambda docs: co_training.score_quality(docs, docs.sparkSession.createDataFrame([], LABELS)),
    ],
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
