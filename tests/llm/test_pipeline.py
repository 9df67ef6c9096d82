"""The whole pipeline on small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence


def test_stages_keep_columns_and_clean_documents(spark, odd_documents, tmp_path):
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_documents.columns
        docs.write.parquet(str(tmp_path / stage.__name__))
        docs = spark.read.parquet(str(tmp_path / stage.__name__))
    left = {x["doc_id"] for x in docs.collect()}
    assert {0, 1, *range(15, 35)} <= left and not left & {2, 3, 4, 5, 6, 7, 8}


def test_run_packs_what_is_left(spark, tmp_path):
    rows = [(k, sentence(k, 50), None if k % 2 else "en", "host", 1, "", "", "") for k in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x["doc_id"] for row in found for x in row["documents"]} == set(range(20))


def test_text_in_no_learned_language_goes(spark):
    """Sentences of common words, one that switches between languages, and other scripts."""
    words = {"en": "the house with which they would have thought through this".split(),
             "de": "der Schlüssel und nicht durch eine Straße zwischen ich auch".split()}
    made = lambda k, x: " ".join(random.Random(k).choices(words[x], k=30))
    rows = [(k, made(k, x), x) for k in range(40) for x in words]
    rows += [(100, made(100, "en") + " " + made(101, "de"), None), (101, "语言是人类最重要的交际工具 " * 5, None),
             (102, "Η γλώσσα είναι ένα σύστημα επικοινωνίας " * 5, None), (103, "12 34 !", "en"), (104, None, None)]
    docs = spark.createDataFrame([(k, text, lang, "host", 1, "", "", "") for k, text, lang in rows], SCHEMA)
    left = corpus_pipeline.language_id(spark, docs, "").collect()
    assert {x["doc_id"] for x in left} == {*range(40), 100} and len(left) == 81
    assert all(x["lang"] in words for x in left)


def test_run_on_an_empty_table(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
