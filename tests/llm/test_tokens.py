"""Token files, packing and pieces against the tokenizer libraries."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstats.llm.encoding import Encoder
from reelstats.llm.packing import Plan, cut_pieces, pack, with_offsets
from reelstats.llm.piece_transducer import PieceTransducer, encode_pieces
from reelstats.llm.token_files import read_token_files, write_token_files


def expected(docs, tokenizer, end_id):
    tokens = Tokenizer.from_file(tokenizer)
    tokens.encode_special_tokens = True
    return [(x["doc_id"], tokens.encode(x["text"] or "", add_special_tokens=False).ids + [end_id])
            for x in docs.select("doc_id", "text").collect()]


def numbers(data) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, "<u4").tolist())


def test_new_words_go_straight_to_the_merges(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as file:
        tokens = Encoder(file.read())
    whole = tokens.tokenizer
    texts = ["Unseen words, naïve\nones... (don't) it's' x''s a.'s \n  b\t\u00a0c\r\nd1 2e <|endoftext|>", "été×÷ẞß ǅ ɐʰ\n\nǈx!?\n", " \n a", ""]
    for text in texts:
        assert np.frombuffer(tokens.encode(text), tokens.type).tolist() == whole.encode(text, add_special_tokens=False).ids
    truth = whole.encode("\nanother strange würde, word***", add_special_tokens=False).ids
    monkeypatch.setattr(tokens, "tokenizer", None)
    tokens["\n"], tokens[","], tokens["***"] = [np.array(whole.encode(x).ids, tokens.type).tobytes() for x in ("\n", ",", "***")]
    assert np.frombuffer(tokens.encode("\nanother strange würde, word***"), tokens.type).tolist() == truth


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_token_files_give_back_all_ids_in_order(request, spark, tmp_path, tokenizer, name):
    docs = request.getfixturevalue(name)
    write_token_files(docs, str(tmp_path / "out"), tokenizer, 2)
    rows = sorted(read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda x: x["start"])
    assert Counter((x["doc_id"], numbers(x["ids"])) for x in rows) == Counter((k, tuple(v)) for k, v in expected(docs, tokenizer, 2))
    place = 0
    for x in rows:
        assert x["start"] == place and x["n_tokens"] == len(x["ids"]) // 4
        place += x["n_tokens"]
    ids = [-1 if x["doc_id"] is None else x["doc_id"] for x in rows]
    assert ids == sorted(ids)


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
@pytest.mark.parametrize("window", [64, 2048])
def test_each_token_is_packed_once(request, tokenizer, name, window):
    docs = request.getfixturevalue(name)
    rows = with_offsets(cut_pieces(docs, tokenizer, 1, window)).collect()
    truth = expected(docs, tokenizer, 1)
    assert Counter(t for x in rows for t in numbers(x["ids"])) == Counter(t for _, ids in truth for t in ids)
    by_id, sequences = defaultdict(list), defaultdict(list)
    for x in rows:
        by_id[x["doc_id"]].append(x)
        sequences[x["sequence_id"]].append((x["offset"], x["length"]))
    if name == "documents":
        for doc_id, ids in truth:
            pieces = sorted(by_id[doc_id], key=lambda x: x["start"])
            assert sum((numbers(x["ids"]) for x in pieces), ()) == tuple(ids)
    for pieces in sequences.values():
        place = 0
        for offset, length in sorted(pieces):
            assert offset == place and length > 0
            place += length
        assert place <= window


def test_packed_sequences_hold_their_documents(documents, tokenizer):
    truth = dict(expected(documents, tokenizer, 1))
    for x in pack(documents, tokenizer, 1, 256).collect():
        ids = numbers(x["ids"])
        assert len(ids) == x["length"] <= 256
        for part in x["documents"]:
            own = truth[part["doc_id"]][part["start"]:part["start"] + part["length"]]
            assert list(ids[part["offset"]:part["offset"] + part["length"]]) == own


def test_plan_leaves_little_room():
    counts = {k: 1000 // k + 3 for k in range(1, 65)}
    plan = Plan(counts, 64)
    assert plan.sequences <= -(-sum(k * n for k, n in counts.items()) // 64) + 2


@pytest.mark.parametrize("name", ["odd_documents", "no_documents"])
def test_pieces_match_the_library(request, piece_model, name):
    docs = request.getfixturevalue(name)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    found = Counter((x["doc_id"], tuple(x["piece_ids"]), x["decoded"], x["n_pieces"]) for x in encode_pieces(docs, piece_model).collect())
    truth = Counter()
    for x in docs.collect():
        ids = library.encode(x["text"] or "")
        truth[x["doc_id"], tuple(ids), library.decode(ids), len(ids)] += 1
    assert found == truth


def test_a_known_path_looks_up_no_merges(piece_model, monkeypatch):
    with open(piece_model, "rb") as file:
        pieces = PieceTransducer(file.read())
    path = pieces.shortest_path("▁unbelievable")
    assert "".join(path) == "▁unbelievable" and len(path) > 1
    monkeypatch.setattr(pieces, "_merged", None)
    assert pieces.shortest_path("▁unbelievable") == path
