"""The stages of the corpus pipeline, one after another, on small made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from cairn.llm import piece_encoding

DOCS = "doc_id long, text string, lang string, source string, n_chars int, _row long, row string"
LABELS = "doc_id long, quality int, toxic int"
MENU = "All rights of this made up site are reserved"


def _documents():
    """Made-up prose with a line that all sites share, near copies, and null, empty, long and repeated rows."""
    draw = np.random.default_rng(4)
    words = np.array([a + b for a in ("ka", "lo", "mi", "ra", "tu", "se") for b in ("", "n", "sto", "vel", "ri", "mo")])
    texts = [" ".join(draw.choice(words, 80)) + "\n" + MENU for _ in range(40)]
    texts += ["more " + texts[3], "and more " + texts[3], None, "", " ".join(draw.choice(words, 20_000)), "few words"]
    rows = [(i, t, "en", f"site{i % 20}", len(t or ""), i, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5]]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_documents(), DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def passed(spark, root):
    """What each stage keeps, by name, from all that the one before it kept."""
    docs, found = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        docs.write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        found[name] = docs
    return found


def test_documents_keep_their_columns(spark, root, passed):
    columns = spark.read.parquet(f"{root}/documents.parquet").columns
    for name, docs in [*passed.items()][:-1]:
        assert docs.columns == columns
        assert docs.where("n_chars <> length(text)").count() == 0
        assert docs.where("doc_id <> _row OR row <> 'clash'").count() == 0


def test_each_decision_takes_effect(passed):
    good, lines, single = (passed[name].collect() for name in ("quality_rules", "line_dedup", "near_duplicates"))
    assert {r["doc_id"] for r in good} == {*range(42), 44} and len(good) == 44
    assert len(lines) == len(good) and sum(MENU in r["text"] for r in lines) == 1
    assert sorted(r["doc_id"] for r in single) == [*range(40), 44]


def test_the_mix_is_encoded_whole(passed):
    from sentencepiece import SentencePieceProcessor
    import os

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))
    chunks = passed["piece_encoding"].orderBy("doc_id", "chunk").collect()
    ids = sorted(i for r in chunks for i in r["ids"])
    assert ids == sorted(i for r in passed["source_mix"].collect() for i in model.encode(r["text"]))


def test_all_stages_run_in_a_row(spark, root, passed):
    assert corpus_pipeline.run(spark, root).count() == passed["piece_encoding"].count()


def test_no_documents(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("labels", LABELS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
