"""The line model against enumeration, and its accuracy on texts that it has not seen."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.quality_model import MAX_CHARS, lines_of, marginals, train, training_texts, with_quality
from reelstats.llm.queries import line_quality_scores


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    sizes = [1, 6, 2, 3]
    scores, moves = rng.normal(size=(sum(sizes), 2)), rng.normal(size=(2, 2))
    first = np.zeros(len(scores), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    want, pairs = np.zeros_like(scores), np.zeros((2, 2))
    for start, size in zip(np.flatnonzero(first), sizes, strict=True):
        ways = list(product((0, 1), repeat=size))
        weight = np.exp([sum(scores[start + k, x] for k, x in enumerate(way)) + sum(moves[a, b] for a, b in zip(way, way[1:], strict=False)) for way in ways])
        for way, w in zip(ways, weight / weight.sum(), strict=True):
            for k, x in enumerate(way):
                want[start + k, x] += w
            for a, b in zip(way, way[1:], strict=False):
                pairs[a, b] += w
    found, moved = marginals(scores, first, moves)
    assert np.allclose(found, want) and np.allclose(moved, pairs)


def made_up(seed: int) -> tuple[str, int]:
    """Made up: prose, or the same with a block of table cells, symbols or repeated words."""
    picks = random.Random(seed)
    word = lambda: "".join(picks.choices("abcdeilmnorstu", k=picks.randint(2, 9)))
    prose = [" ".join(word() for _ in range(picks.randint(5, 20))).capitalize() + "." for _ in range(picks.randint(2, 6))]
    if seed % 2:
        return "\n".join(prose), 1
    junk = picks.choice([lambda: " | ".join(word() for _ in range(9)), lambda: "### ".join(word() for _ in range(9)) + " $$$", lambda: " ".join([word()] * 12)])
    return "\n".join(prose[:1] + [junk() for _ in range(4)] + prose[1:2]), 0


@pytest.fixture(scope="module")
def model():
    return train([made_up(k) for k in range(400)])


def test_unseen_texts_are_told_apart(model):
    texts = [made_up(k) for k in range(1000, 1400)]
    scores = model.scores(lines_of([x for x, _ in texts]), len(texts))
    assert ((scores >= 0.5) == [y for _, y in texts]).mean() > 0.97


def test_scores_do_not_depend_on_the_batch(model):
    texts = [None, "", " \n\n", *(made_up(k)[0] for k in range(20)), "one", "a\n" * 3000, "x" * 100_000]
    together = model.scores(lines_of(texts), len(texts))
    alone = [model.scores(lines_of([x]), 1)[0] for x in texts]
    assert np.allclose(together, alone) and (together[:3] == 0).all() and ((together >= 0) & (together <= 1)).all()


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_every_row_gets_a_score(request, model, name):
    docs = request.getfixturevalue(name)
    for use in (model, None):
        rows = with_quality(docs, use).collect()
        assert len(rows) == docs.count() and all(0 <= x["quality_score"] <= 1 for x in rows)
        assert all(x["quality_score"] == 0 for x in rows if use is None or not (x["text"] or "").strip())


def test_training_leaves_out_unusable_rows(spark):
    rows = [("fine text", 1), ("bad", 0), (None, 1), ("", 0), ("no label", None), ("other", 7), ("x" * (MAX_CHARS + 1), 1)]
    table = spark.createDataFrame([(k, *x) for k, x in enumerate(rows)], "doc_id long, text string, quality int")
    assert sorted(training_texts(table.drop("quality"), table.drop("text"))) == [("bad", 0), ("fine text", 1)]
    assert train([]) is None and train([(" ", 1)]) is None


def test_held_out_documents_are_never_learned_from(spark, tmp_path):
    """With the labels of held-out documents turned round, all scores stay."""
    rows = [(k, *made_up(k)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    turned = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    scores = []
    for name, label in (("a", F.col("quality")), ("b", turned)):
        docs.select("doc_id", "text").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs.select("doc_id", label.alias("quality")).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append({x["doc_id"]: x for x in line_quality_scores(spark, f"{tmp_path}/{name}").collect()})
    assert scores[0] == scores[1] and len(scores[0]) == 300
    unseen = [x for x in scores[0].values() if x["held_out"]]
    assert len(unseen) > 60 and np.mean([x["predicted"] == x["doc_id"] % 2 for x in unseen]) > 0.9
