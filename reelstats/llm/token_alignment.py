"""Where two tokenizers cut a text at the same place.

Both token sequences cover the same bytes. Places where a token of each ends cut them
into groups, and tokens of the two whose bytes overlap are linked. What is known of a
byte range is a fragment: tokens up to its first common end (they may continue a group
from before), closed groups, and tokens after its last common end. Joining neighbouring
fragments is associative, so the ranges of a very long text are handled by many tasks
and joined in a tree.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from reelstats.llm.encoding import tokenizer_text
from reelstats.operators.common import broadcast_if_small
from reelstats.sources.stages import materialize

# Bytes of a range, and how many fragments one step of the tree joins.
RANGE = 1 << 16
FAN = 16
# Neither tokenizer joins what stands on both sides of a space or line feed that
# follows a visible character.
_BORDER = re.compile(rb"(?<=[!-~])[ \n]")
# How byte-level tokenizers part a text before they merge.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A token as one number: its end, which tokenizer it is of, its id.
_ID_BITS = 21
_PAIR = 1 << _ID_BITS
# Rows of the table of linked ids up to which every task gets all of it.
_SENT_PAIRS = 1_000_000
# An id is written before a comma, a bar or a semicolon.
_MARKS = np.array([",", "|", ";"])

FRAGMENT = ("head array<long>, groups binary, n_groups long, n_a long, n_b long, links binary, "
            "tail array<long>, whole boolean")


class Fragment(NamedTuple):
    """Tokens that end in a byte range. ``groups`` is null if no end is common, and
    all tokens are in ``head`` then; each group is written as its ids, with a semicolon
    after it. ``links`` are pairs of ids as 64-bit numbers; ``whole`` is false if the
    tokens' bytes are not those of the text."""
    head: np.ndarray
    groups: bytes | None
    n_groups: int
    n_a: int
    n_b: int
    links: bytes
    tail: np.ndarray
    whole: bool


_NONE = np.empty(0, np.int64)


@lru_cache(maxsize=1)
def _written() -> np.ndarray:
    """Ids with each mark, padded with zero bytes; larger ones are written when met."""
    return np.char.add(np.arange(1 << 16).astype("U8")[:, None], _MARKS).astype("S8").ravel()


def _text(ids: np.ndarray, marks: np.ndarray) -> bytes:
    if ids.max(initial=0) < 1 << 16:
        return _written()[ids * 3 + marks].tobytes().replace(b"\0", b"")
    return "".join(f"{k}{',|;'[m]}" for k, m in zip(ids.tolist(), marks.tolist(), strict=True)).encode()


def closed(tokens: np.ndarray) -> Fragment:
    """Tokens that start and end at common places, as closed groups."""
    if not len(tokens):
        return START
    ends, side, ids = tokens >> _ID_BITS + 1, tokens >> _ID_BITS & 1, tokens & _PAIR - 1
    last = np.diff(ends, append=-1) != 0
    # Between two neighbouring ends, of whichever tokenizer, one token of each is open.
    places, is_b = ends[last], side == 1
    a, b = ids[~is_b], ids[is_b]
    links = a[np.searchsorted(ends[~is_b], places)] * _PAIR + b[np.searchsorted(ends[is_b], places)]
    common = ends[1:][~last[:-1]]
    part = np.searchsorted(common, ends) * 2 + side
    order = np.argsort(part, kind="stable")
    step = np.diff(part[order], append=part[order[-1]] + 1)
    marks = np.where(step == 0, 0, np.where(side[order] == 0, 1, 2))
    return Fragment(_NONE, _text(ids[order], marks), len(common), len(a), len(b), links.tobytes(), _NONE, True)


def fragment(tokens: np.ndarray, whole: bool = True) -> Fragment:
    """The fragment of the tokens of a range, given in order of their ends."""
    ends = tokens >> _ID_BITS + 1
    common = np.flatnonzero(ends[1:] == ends[:-1]) + 2
    if not len(common):
        return Fragment(tokens, None, 0, 0, 0, b"", _NONE, whole)
    first, last = common[0], common[-1]
    return closed(tokens[first:last])._replace(head=tokens[:first], tail=tokens[last:], whole=whole)


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    whole = left.whole and right.whole
    if left.groups is None:
        return right._replace(head=np.concatenate([left.head, right.head]), whole=whole)
    if right.groups is None:
        return left._replace(tail=np.concatenate([left.tail, right.head]), whole=whole)
    parts = [left, closed(np.concatenate([left.tail, right.head])), right]
    return Fragment(left.head, b"".join(x.groups for x in parts), sum(x.n_groups for x in parts),
                    sum(x.n_a for x in parts), sum(x.n_b for x in parts), b"".join(x.links for x in parts), right.tail, whole)


START = Fragment(_NONE, b"", 0, 0, 0, b"", _NONE, True)


def byte_level_encoding(file: str) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The encoding that a byte-level tokenizer file describes, for texts in which special
    tokens are ordinary characters, and the bytes of its ids."""
    model = json.loads(file)["model"]
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids are not in the order of merges")
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in letters]
    byte = {chr(x): x for x in letters} | {chr(256 + k): x for k, x in enumerate(rest)}
    used = {*merged, *(model["vocab"][x] for x in byte)}
    spelled = {k: bytes(byte[c] for c in x) for x, k in model["vocab"].items() if k in used}
    return tiktoken.Encoding("byte level", pat_str=_PATTERN, mergeable_ranks={x: k for k, x in spelled.items()}, special_tokens={}), spelled


class Aligner:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.bytes_a = byte_level_encoding(byte_level)
        proto = model_format.ModelProto.FromString(pieces)
        kinds = model_format.ModelProto.SentencePiece
        if any(re.search("[^▁]▁|\n", x.piece) for x in proto.pieces):
            raise ValueError("a piece goes on past the end of a word")
        proto.normalizer_spec.add_dummy_prefix = False
        self.b = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.bytes_b = {k: bytes([int(x.piece[3:5], 16)]) if x.type == kinds.BYTE else x.piece.replace("▁", " ").encode()
                        for k, x in enumerate(proto.pieces)}
        self.sizes = [np.array([len(x.get(k, b"")) for k in range(max(x) + 1)]) for x in (self.bytes_a, self.bytes_b)]

    def tokens(self, text: str) -> tuple[np.ndarray, bool]:
        """The tokens of both by their ends, and whether their bytes are the text's."""
        data = text.encode()
        ids = (self.a.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64),
               np.array(self.b.encode(text), np.int64))
        # The first tokenizer spells any text; the second writes spaces as a sign of its own.
        ends = [np.cumsum(size[k]) for size, k in zip(self.sizes, ids, strict=True)]
        same = all(len(x) and x[-1] == len(data) for x in ends) and "▁" not in text
        return np.sort(np.concatenate([(end * 2 + side) * _PAIR + k for side, (end, k) in enumerate(zip(ends, ids, strict=True))])), same

    def align_range(self, text: str, begin: int, low: int, high: int) -> Fragment:
        """The fragment of bytes ``low`` to ``high`` of a longer text, of which
        ``text`` is a stretch from byte ``begin`` that no token leaves."""
        tokens, same = self.tokens(text)
        tokens += begin * 2 * _PAIR
        ends = tokens >> _ID_BITS + 1
        return fragment(tokens[(low < ends) & (ends <= high)], same)

    def align(self, text: str) -> Fragment:
        """The fragment of a whole text."""
        return fragment(*self.tokens(text))


def byte_ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(low, high, begin, end): ranges of about ``size`` bytes that cover ``data``,
    each with the stretch around it that no token leaves. Ranges end anywhere; only
    one that ends in a very long word is followed by one that is longer."""
    low = begin = start = 0
    for end in chain((x.start() for x in _BORDER.finditer(data)), [len(data)]):
        if end - low >= size:
            high = max(low + size, start)
            yield low, high, begin, end
            low, begin = high, start if high < end else end
        start = end
    if low < len(data):
        yield low, len(data), begin, len(data)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """This worker's aligner for two tokenizers."""
    return Aligner(byte_level, pieces)


def _finish(found: Fragment) -> dict:
    """What is kept of a whole text."""
    found = join(START, found)
    if not found.whole or not found.n_groups:
        return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": [], "times": []}
    links, times = np.unique(np.frombuffer(found.links, "<i8"), return_counts=True)
    return {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": len(found.links) // 8,
            "groups_sha256": hashlib.sha256(found.groups[:-1]).hexdigest(), "links": links, "times": times}


FINISHED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<long>"


def _long_texts(texts: DataFrame, tokenizers, size: int) -> DataFrame:
    """(key, ...) of the rows of (key, text), by ranges that tasks share."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                data = f" {text}".encode()
                for part, (low, high, begin, end) in enumerate(byte_ranges(data, size)):
                    yield pd.DataFrame({"key": [key], "part": [part], "low": [low], "high": [high], "begin": [begin],
                                        "stretch": [data[begin:end].decode()]})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = aligner(*tokenizers.value)
        for batch in batches:
            found = [tool.align_range(x.stretch, x.begin, x.low, x.high) for x in batch.itertuples()]
            yield pd.concat([batch[["key", "part"]].reset_index(drop=True), pd.DataFrame(found, columns=Fragment._fields)], axis=1)

    def joined(rows: pd.DataFrame) -> Fragment:
        rows = rows.sort_values("part")[list(Fragment._fields)]
        return reduce(join, [Fragment(*x)._replace(head=x.head.astype(np.int64), tail=x.tail.astype(np.int64)) for x in rows.itertuples(index=False)])

    def step(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows["key"].iloc[0], rows["part"].iloc[0] // FAN, *joined(rows))], columns=["key", "part", *Fragment._fields])

    def last(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"key": rows["key"].iloc[0]} | _finish(joined(rows))])

    ranges = texts.mapInPandas(cut, "key string, part long, low long, high long, begin long, stretch string")
    parts = materialize(ranges.repartition("key", "part").mapInPandas(align, f"key string, part long, {FRAGMENT}"), "fragments")
    while (parts.agg(F.max("part")).first()[0] or 0) >= FAN:
        parts = materialize(parts.groupBy("key", F.floor(F.col("part") / FAN)).applyInPandas(step, parts.schema), "fragments")
    return parts.groupBy("key").applyInPandas(last, f"key string, {FINISHED}")


def aligned(docs: DataFrame, byte_level_path: str, pieces_path: str, size: int = RANGE) -> DataFrame:
    """For each row of ``docs``: doc_id, tokens of each tokenizer (n_a, n_b), n_groups,
    n_links, a checksum of the groups, and its distinct linked pairs of ids (links,
    each a * 2^21 + b) with how often they are linked (times).

    Texts get a space in front, as the second tokenizer adds one. Null and empty
    texts, and those whose tokens do not spell the text, have no tokens."""
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    spark = docs.sparkSession
    byte_level = tokenizer_text(spark, byte_level_path)
    tokenizers = spark.sparkContext.broadcast((byte_level.value, pieces))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = aligner(*tokenizers.value)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low:low + 500]
                found = pd.DataFrame([_finish(tool.align(f" {x}") if x else START) for x in part["text"]])
                yield found.assign(doc_id=part["doc_id"].to_numpy())[["doc_id", *found.columns]]

    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    short = docs.select("doc_id", "text").where(~is_long).mapInPandas(run, f"doc_id long, {FINISHED}")
    keyed = docs.where(is_long).select("doc_id", F.sha2("text", 256).alias("key"), "text")
    found = _long_texts(keyed.groupBy("key").agg(F.first("text").alias("text")), tokenizers, size)
    return short.unionByName(keyed.select("doc_id", "key").join(found, "key").drop("key"))


def alignment_report(docs: DataFrame, byte_level_path: str, pieces_path: str, size: int = RANGE) -> DataFrame:
    """``aligned`` with two figures on how usual a document's links are in all
    documents: n_best, links that no other id is linked more often with the same id of
    the second tokenizer than this one, and count_sum, how often the document's links
    occur in all documents. All are 0 for documents without tokens."""
    rows = materialize(aligned(docs, byte_level_path, pieces_path, size).withColumn("row", F.xxhash64(F.expr("uuid()"))), "alignments")
    linked = F.explode(F.arrays_zip("links", "times")).alias("link")
    counts = materialize(rows.select(linked).groupBy(F.col("link.links").alias("pair")).agg(F.sum("link.times").alias("count")), "pairs")
    target = F.col("pair") % _PAIR
    highest = counts.groupBy(target.alias("target")).agg(F.max("count").alias("highest"))
    known = broadcast_if_small(counts.join(highest, target == F.col("target")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")),
                               _SENT_PAIRS)
    sums = (rows.select("doc_id", "row", linked).select("doc_id", "row", F.col("link.links").alias("pair"), "link.times")
            .join(known, "pair").groupBy("doc_id", "row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
            .select(F.col("row").alias("_row"), F.col("doc_id").alias("_id"), "n_best", "count_sum"))
    return (rows.join(sums, (F.col("row") == F.col("_row")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
