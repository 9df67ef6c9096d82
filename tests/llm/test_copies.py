"""Near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from reelstats.llm.components import connected_components
from reelstats.llm.near_copies import block_components, drop_near_duplicates, near_duplicates
from reelstats.llm.repeats import removal_report, remove_repeats
from tests.llm.conftest import sentence


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def groups(sets, percent):
    """The smallest key that links lead to, for each key of ``sets``."""
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_groups_match_all_pairs(documents):
    sets = {x["doc_id"]: shingles(x["text"], 3) for x in documents.collect()}
    group = groups(sets, 85)
    found = {x["doc_id"]: tuple(x)[1:] for x in near_duplicates(documents, 3, 85).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert group[2] == group[3] == 1 and group[8] == 7


def test_pairs_in_a_family_of_texts_just_below_the_threshold(spark):
    """Each text has ten words of a template changed, two of them like its partner."""
    texts = {}
    for k in range(200):
        words = sentence(1, 600).split()
        for place in random.Random(k).sample(range(100), 8):
            words[3 * place] = f"text{k}"
        for place in random.Random(k // 2).sample(range(100, 200), 2):
            words[3 * place] = f"pair{k // 2}"
        texts[k] = " ".join(words)
    group = groups({k: shingles(x, 3) for k, x in texts.items()}, 85)
    assert all(group[k] == group[k + 1] for k in range(0, 200, 2)) and len(set(group.values())) > 50
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85)
    assert {x["doc_id"]: x["component_id"] for x in found.collect()} == group


def test_one_document_of_each_group_stays(odd_documents):
    left = drop_near_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    ids = Counter(x["doc_id"] for x in left.collect())
    assert ids[1] == 1 and not ids.keys() & {2, 3, 8}
    assert ids[12] == ids[20] == 1  # equal rows are one document
    assert ids[11] == 2  # two texts under one id
    assert ids[5] == 2 and ids[None] == 2  # no words, no id


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == drop_near_duplicates(no_documents).count() == 0
    assert removal_report(no_documents).count() == remove_repeats(no_documents).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(None, 3), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)} | {200: 200}


def covered(texts, length):
    seen = Counter(x[k:k + length] for x in texts for k in range(len(x) - length + 1))
    for x in texts:
        marks = bytearray(len(x))
        for k in range(len(x) - length + 1):
            if seen[x[k:k + length]] > 1:
                marks[k:k + length] = b"\1" * length
        yield marks


@pytest.mark.parametrize("name", ["documents", "odd_documents"])
@pytest.mark.parametrize("length", [5, 20, 27, 50, 200])
def test_repeated_bytes_match_brute_force(request, name, length):
    docs = request.getfixturevalue(name)
    rows = [(x["doc_id"], (x["text"] or "").encode()) for x in docs.collect()]
    truth = Counter()
    for (doc_id, data), marks in zip(rows, covered([x[1] for x in rows], length), strict=True):
        left = bytes(x for x, gone in zip(data, marks, strict=True) if not gone)
        runs = len([x for x in bytes(marks).split(b"\0") if x])
        truth[doc_id, len(data), sum(marks), runs, hashlib.sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, removal_report(docs, length).collect())) == truth


def test_shared_passage_is_cut_and_the_rest_stays(documents):
    before = {x["doc_id"]: x for x in documents.collect()}
    after = {x["doc_id"]: x for x in remove_repeats(documents).collect()}
    assert before.keys() == after.keys() and after[0] == before[0] and after[4] == before[4]
    assert 0 < len(after[11]["text"]) < len(before[11]["text"])
    assert after[11]["n_chars"] == len(after[11]["text"])


def test_blocks_find_all_links():
    """Sets that differ a little, some joined already; a chain of links is one component."""
    picks = random.Random(8)
    base = picks.sample(range(10 ** 9), 400)
    sets = []
    for k in range(60):
        part = set(base[:100 + 5 * k]) if k % 2 else set(picks.sample(base, 330))
        sets.append(np.array(sorted(part), np.int64))
    known = np.arange(60)
    known[7] = known[31] = 7
    want = groups({k: set(x.tolist()) for k, x in enumerate(sets)}, 85)
    low, high = sorted((want[7], want[31]))
    want = {k: low if v == high else v for k, v in want.items()}
    assert dict(enumerate(block_components(sets, known, 85).tolist())) == want and 1 < len(set(want.values())) < 60
