"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.llm.spelling_variants import is_near, near_pairs, variants


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(rows: list[tuple]) -> set[tuple]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda x: x[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {k: n for k, n in counts.items() if n > 1 and len(k) >= 7}
    near = {a: [b for b in words if abs(len(a) - len(b)) < 2 and edits(a, b) == 1] for a in words}
    best = {a: min(found, key=lambda x: (-words[x], x)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if words[b] >= 10 * words[a]}
    out = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return out


# Made up: misspelt words, chains of forms, ties, letters outside a-z, and a long run.
SPELLED = (["characters"] * 300 + ["charactars"] * 25 + ["charactrs"] * 2 + ["characterss"] * 2 + ["abcdefg", "abcdefh", "abcdefi"] * 3
           + ["Élégance", "élégance"] * 4 + ["garçonnet"] * 50 + ["garconnet"] * 3 + ["x" * 400, "x" * 401] * 2 + ["short", "shorts"] * 9)


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_variants_equal_all_pairs(request, spark, name):
    docs = request.getfixturevalue(name)
    if name == "documents":
        made_up = [(2000 + k, " ".join(SPELLED[k::40])) for k in range(40)]
        docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made_up, "doc_id long, text string"))
    found = variants(docs).collect()
    truth = expected([(x["doc_id"], x["text"]) for x in docs.select("doc_id", "text").collect()])
    assert len(found) == len(truth) and {tuple(x) for x in found} == truth
    if name == "documents":
        assert {x["root"] for x in found if x["word"].startswith("charact")} == {"characters"}


def test_pairs_among_many_similar_words(spark):
    letters = "abcdefg"
    words = sorted({"wordwo" + a + b + c for a in letters for b in letters for c in letters})
    words += [x + "s" for x in words[::2]] + [x[1:] for x in words[::3]]
    rows = spark.createDataFrame([(x,) for x in words], "word string").withColumn("n", F.lit(2))
    truth = {(a, b) for a in words for b in words if a < b and edits(a, b) == 1}
    found = near_pairs(rows).collect()
    assert len(found) == len(truth) and {tuple(sorted((x["a"], x["b"]))) for x in found} == truth


def test_is_near_equals_edit_distance():
    words = ["abcdefg", "abcdef", "abcdefgh", "xabcdefg", "abxdefg", "bacdefg", "abcdegf", "abcdefg"]
    assert all(is_near(a, b) == (edits(a, b) == 1) for a in words for b in words)
