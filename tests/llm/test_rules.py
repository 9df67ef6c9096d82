"""Quality rules, languages, licences, shards and vectors on built rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.llm import language, line_rules
from reelstats.llm.licenses import NOTICES, PHRASES, automaton, evaluate, scan, scan_licenses
from reelstats.llm.sharding import assign_shards, difference
from reelstats.llm.vector_search import best_of_block, nearest
from tests.llm.conftest import SCHEMA, sentence


def metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k:k + 8])].append(k)
    repeated = {i for x in places.values() if len(x) > 1 for k in x for i in range(k, k + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_metrics(odd_documents):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    truth = Counter()
    for x in odd_documents.collect():
        found = metrics(x["text"])
        truth[x["doc_id"], *found, found[0] < 20 or 100 * found[4] > 30 * found[0]] += 1
    assert Counter(map(tuple, line_rules.quality_report(odd_documents).select(names).collect())) == truth


def test_common_lines_go_and_depleted_documents_with_them(spark):
    notice = "Accept all cookies 12 to read on and subscribe to our letter today for more of the news that you like"
    rows = [(k, f"{notice}\n{sentence(k, 60)}", "en", "a", 0, "", "", "") for k in range(25)]
    rows += [(100, f"{notice}\nfew words", "en", "a", 0, "", "", ""), (101, f"{notice}\nfew words", "en", "b", 0, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = {x["doc_id"]: x for x in line_rules.clean_documents(docs).collect()}
    assert left.keys() == {*range(25), 101}
    assert left[3]["text"] == sentence(3, 60) and left[3]["n_chars"] == len(left[3]["text"])
    assert left[101]["text"].startswith(notice)  # common on another host only


def test_a_long_notice_goes_like_a_short_one(spark):
    notice = sentence(7, 90)
    rows = [(k, f"{notice}\n{sentence(k, 60)}", "en", "a", 0, "", "", "") for k in range(100, 125)]
    rows.append((200, f"{notice}\nfew words", "en", "a", 0, "", "", ""))
    left = {x["doc_id"]: x["text"] for x in line_rules.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(notice) > 400 and left == {k: sentence(k, 60) for k in range(100, 125)}


def test_clean_documents_of_no_documents(no_documents):
    assert line_rules.clean_documents(no_documents).columns == no_documents.columns
    assert line_rules.clean_documents(no_documents).count() == 0


def test_languages_of_held_out_lines_and_words(spark):
    words = {"en": "the house with which they would have thought through this".split(),
             "de": "der Schlüssel und nicht durch eine Straße zwischen ich auch".split()}
    made = lambda k, x: " ".join(np.random.default_rng(k).choice(words[x], 12))
    rows = [(k, made(k, x), x) for k in range(60) for x in words]
    model = language.train(language.training_lines(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    texts = [(1, made(900, "en")), (2, made(901, "de")), (3, None), (4, "12 !"), (5, ""), (6, made(902, "de") + "\n" + made(903, "de") + " the house")]
    found = {x["doc_id"]: x["language"] for x in language.with_language(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [found[k]["lang"] for k in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= x["score"] <= 1 for x in found.values()) and found[6]["score"] < found[2]["score"]


def test_training_lines_of_long_texts_and_of_each_language(spark, monkeypatch):
    monkeypatch.setattr(language, "LINES", 50)
    rows = [("en", sentence(k, 1000)) for k in range(5)] + [("zh", "".join(sentence(9, 900).split()))]
    rows += [("de", "\n".join(sentence(100 * k + n, 5) for n in range(100))) for k in range(1, 31)]
    found = defaultdict(list)
    for lang, line in language.training_lines(spark.createDataFrame(rows, "lang string, text string")):
        found[lang].append(line)
    assert Counter(w for x in found["en"] for w in x.split()) == Counter(w for lang, x in rows if lang == "en" for w in x.split())
    assert sum(map(len, found["zh"])) == len(rows[5][1]) and max(len(x) for y in found.values() for x in y) <= 2000
    assert 20 < len(found["de"]) < 90


def test_forward_backward_matches_all_paths():
    draw = np.random.default_rng(5)
    scores, moves = draw.normal(size=(4, 2)), draw.normal(size=(2, 2))
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[k, x] for k, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        for k, x in enumerate(path):
            total[k, x] += weight
    found, _ = language.posteriors(scores, np.array([4]), moves)
    assert np.allclose(found, total / total.sum(axis=1, keepdims=True))


def test_no_language_to_learn(no_documents, documents):
    model = language.train(language.training_lines(no_documents))
    assert model is None
    assert {x["language"]["lang"] for x in language.with_language(documents, model).collect()} == {"und"}


@pytest.mark.parametrize(("expression", "names", "free"), [
    ("MIT", {"mit"}, True), ("MIT OR GPL-2.0-only", {"mit", "gpl-2.0-only"}, True), ("MIT AND GPL-2.0-only", {"mit", "gpl-2.0-only"}, False),
    ("GPL-2.0-only AND MIT OR ISC", {"gpl-2.0-only", "mit", "isc"}, True), ("GPL-2.0-only AND (MIT OR ISC)", {"gpl-2.0-only", "mit", "isc"}, False),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl-2.0-only"}, False)])
def test_license_expressions(expression, names, free):
    assert evaluate(expression) == (names, free)


@pytest.mark.parametrize("expression", ["", "OR MIT", "MIT OR", "(MIT", "()"])
def test_malformed_license_expressions(expression):
    assert evaluate(expression) is None


def test_license_places(odd_documents):
    for x in scan_licenses(odd_documents).join(odd_documents.select("doc_id", "text"), "doc_id").where("doc_id != 11").collect():
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [k for p in PHRASES for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert (x["n_words"], x["n_base"], x["first_word"], x["last_word"]) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
        if x["doc_id"] == 14:
            assert (x["base_labels"], x["labels"], x["permissive"]) == ("apache-2,mit", "apache-2,gpl-2.0-only,mit", True)


def test_differencing_finds_an_even_split():
    shards = difference([8, 7, 6, 5, 4], 2)
    assert sorted(sum(s for s, k in zip([8, 7, 6, 5, 4], shards, strict=True) if k == x) for x in (0, 1)) == [14, 16]


def test_shards(odd_documents, no_documents):
    rows = assign_shards(odd_documents, 4).collect()
    assert Counter(x["doc_id"] for x in rows) == Counter(x["doc_id"] for x in odd_documents.collect())
    homes = defaultdict(set)
    for x in rows:
        homes[x["text_crc32"]].add(x["shard"])
    assert all(len(x) == 1 for x in homes.values())
    for shard in range(4):
        slots = sorted(x["slot"] for x in rows if x["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(no_documents, 4).count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    made = {k: draw.integers(-2, 3, 6) / 64 for k in range(90)}
    rows = [(k, x.tolist()) for k, x in made.items()] + [(100, None), (105, [None] * 6), (110, [float("nan")] * 6), (None, [1.0] * 6)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0, k=7).collect()
    truth = set()
    for q in range(0, 90, 5):
        best = sorted((-int(made[q] @ made[k] * 4096), k) for k in made if k != q)[:7]
        truth |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(x) for x in found} == truth


def test_long_lines_and_writing_without_spaces():
    """Made up: two languages, one of them written without spaces."""
    picks = random.Random(2)
    spaced = lambda n: " ".join("".join(picks.choices("abcdefg", k=5)) for _ in range(n))
    joined = lambda n: "".join(picks.choices("日本語中文字符号", k=n))
    model = language.train([("a", spaced(20)) for _ in range(40)] + [("b", joined(80)) for _ in range(40)])
    tool = language.Labeller(model)
    a, b = model.languages.index("a"), model.languages.index("b")
    far = tool.shares(["abc" * 20 + joined(400)])[0]
    assert far[b] > 0.7  # what stands late in a long word counts
    line = spaced(5000) + " " + " ".join(joined(4) for _ in range(5000))
    whole = language.posteriors(tool._scores(line.split()), np.array([10_000]), model.moves.astype(np.float32))[0].mean(axis=0)
    assert np.allclose(tool.shares([line])[0], whole, atol=1e-4) and abs(whole[a] - 0.5) < 0.01
    start = time.time()
    tool.shares([spaced(1000) + " " + " ".join(["abcde"] * 400_000)])
    assert time.time() - start < 10


def test_only_known_licences_are_named(spark):
    """Made up: tags without a licence, and a text with very many notices."""
    texts = ["SPDX-License-Identifier: see LICENSE file", "SPDX-License-Identifier:\nnothing here", "SPDX-License-Identifier: Apache-2.0\nApache License, Version 2",
             "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [x["labels"] for x in found] == ["", "", "apache-2", "gpl-2.0-only"]
    finder = automaton(PHRASES, NOTICES)
    start = time.time()
    many = scan("under the mit license " * 40_000, finder)
    assert many[:4] == (160_000, 40_000, 0, 159_996) and time.time() - start < 1


def test_nearest_with_rare_and_frequent_dimensions():
    rng = np.random.default_rng(5)
    weights = rng.integers(-9, 9, (200, 6)) * (rng.random((200, 6)) < [1, 0.9, 0.5, 0.05, 0.02, 0])
    rows = pd.DataFrame({"vec_id": rng.permutation(200), "weights": list(weights.astype(float))})
    got = best_of_block(rows.head(30), rows, 7)
    for own, vector in zip(rows["vec_id"][:30], weights[:30], strict=True):
        want = sorted((-int(x @ vector), k) for k, x in zip(rows["vec_id"], weights, strict=True) if k != own)[:7]
        assert sorted((-r.score, r.vec_id) for r in got[got["query_id"] == own].itertuples()) == want
