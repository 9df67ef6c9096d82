"""Groups and links of two tokenizers against a plain comparison of byte offsets."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstats.llm.token_alignment import _PAIR, Aligner, alignment_report, byte_ranges, fragment, join


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for x in pieces:
        out.append((at, at + len(x)))
        at += len(x)
    return out


@pytest.fixture(scope="module")
def libraries(tokenizer, piece_model):
    tokens = Tokenizer.from_file(tokenizer)
    tokens.encode_special_tokens = True
    return tokens, sentencepiece.SentencePieceProcessor(model_file=piece_model), Aligner(open(tokenizer).read(), open(piece_model, "rb").read())


def expected(libraries, texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each text."""
    tokens, pieces, tool = libraries
    linked, groups, sizes = [], [], []
    for text in texts:
        a = tokens.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        left, right = [tool.bytes_a[x] for x in a], [tool.bytes_b[x] for x in b]
        if not text or b"".join(left) != f" {text}".encode() or b"".join(right) != f" {text}".encode():
            a, b, left, right = [], [], [], []
        at_a, at_b = spans(left), spans(right)
        linked.append([(x, y) for x, (low, high) in zip(a, at_a) for y, (begin, end) in zip(b, at_b) if low < end and begin < high])
        parts, start = [], 0
        for end in sorted({x[1] for x in at_a} & {x[1] for x in at_b}):
            parts.append("|".join(",".join(str(x) for x, (low, high) in zip(ids, at) if start <= low and high <= end) for ids, at in ((a, at_a), (b, at_b))))
            start = end
        groups.append(parts)
        sizes.append((len(a), len(b)))
    count = Counter(x for row in linked for x in row)
    highest = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return [(*size, len(parts), len(row), sum(count[x] == highest[x[1]] for x in row), sum(count[x] for x in row),
             hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else "")
            for size, parts, row in zip(sizes, groups, linked, strict=True)]


# Made up: white space of all kinds, special strings, a piece that is no space, joined scripts.
ODD = ["a  b\t c\n\nd  e\r\nf();\r\n", "<|endoftext|> <s> </s> <0x41>", "under▁score", "日本語のテキスト 🎬🎬 é́", " ", "\n", "x" * 300, "\x1c a\x85b \x00"]


@pytest.mark.parametrize("size", [7, 64, 1 << 16])
@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_alignment_equals_byte_offsets(request, spark, libraries, tokenizer, piece_model, name, size):
    docs = request.getfixturevalue(name)
    if name == "documents":
        docs = docs.where("n_chars < 3000").select("doc_id", "text").unionByName(
            spark.createDataFrame([(1000 + k, x) for k, x in enumerate(ODD)], "doc_id long, text string"))
    else:
        docs = docs.where("n_chars < 3000 OR n_chars IS NULL")
    rows = docs.select("doc_id", "text").collect()
    truth = expected(libraries, [x["text"] for x in rows])
    found = alignment_report(docs, tokenizer, piece_model, size).collect()
    assert Counter(tuple(x) for x in found) == Counter((x["doc_id"], *y) for x, y in zip(rows, truth, strict=True))


def test_joining_fragments_is_associative(libraries):
    tool = libraries[2]
    picks = random.Random(4)
    for text in [" the unbelievable naïveté of 日本語 tokenizers\nand so on", " " + "ab1" * 40]:
        tokens, _ = tool.tokens(text)
        for _ in range(50):
            cuts = sorted(picks.choices(range(len(text.encode()) + 1), k=3))
            a, b, c, d = [fragment(tokens[(low < tokens // (2 * _PAIR)) & (tokens // (2 * _PAIR) <= high)])
                          for low, high in zip([0, *cuts], [*cuts, len(text.encode())], strict=True)]
            ways = [join(join(a, b), join(c, d)), join(a, join(b, join(c, d))), fragment(tokens)]
            assert len({repr([x.tolist() if isinstance(x, np.ndarray) else x for x in way]) for way in ways}) == 1


def test_ranges_cover_a_text_once():
    data = b" one two " + b"x" * 100 + b" three four five\nsix" * 9
    for size in (1, 5, 30, 1000):
        ranges = list(byte_ranges(data, size))
        assert [x[0] for x in ranges] == [0, *[x[1] for x in ranges[:-1]]] and ranges[-1][1] == len(data)
        assert all(begin <= low < high <= end for low, high, begin, end in ranges)
