"""Passages that occur more than once in a corpus, found by prefix doubling.

A suffix array over every byte of a large corpus would sort a row a byte many
times over. Here the positions are thinned out first: of each window of ``reach``
start positions, only the one with the smallest hash of the bytes that follow is
an anchor. Equal strings have equal anchors, so a string of ``length`` bytes can
only repeat where the prefix at its anchor does.

The rank of a string is a 64-bit name of its bytes. Each round pairs the rank of
the prefix that all starts of an anchor share with the rank of all their bytes.
Starts whose prefix is unique drop out, and those whose bytes all recur are
settled. What is left is ranked again in narrower groups of starts with longer
prefixes, until a prefix is as long as the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.rows import attach, free_name, keyed
from reelstats.operators.common import broadcast_if_small
from reelstats.sources.stages import materialize

# Starts that share a prefix in each round after the first.
ROUNDS = (16, 1)
_GRAM = 16
_SLICE = 1 << 20
_ANCHOR_COLUMNS = "doc_id long, text_key long, start int, starts int, lead int, prefix long, whole long"


def _window(length: int) -> tuple[int, int]:
    """(reach, gram): start positions of a window, and bytes that are hashed from
    each on. All of them lie within ``length`` bytes, so equal strings have equal
    anchors whatever follows them."""
    gram = min(_GRAM, 1 << (((length + 1) // 2).bit_length() - 1))
    return 1 << (max(1, min(2 * length // 3, length - gram + 1)).bit_length() - 1), gram


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position on."""
    out = data.astype(np.uint32) + np.uint32(1)
    span = 1
    while span < gram:
        out = out[:-span] * np.uint32(0x9E3779B1) + out[span:]
        out ^= out >> np.uint32(15)
        span *= 2
    return out * np.uint32(0x85EBCA6B)


def anchors(data: bytes, length: int, reach: int, gram: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first start, last start) for all strings of ``length`` bytes."""
    count = len(data) - length + 1
    raw = np.frombuffer(data, np.uint8)
    for begin in range(0, count, _SLICE):
        size = min(_SLICE, count - begin)
        low = _gram_hashes(raw[begin:begin + size + reach + gram - 2], gram).astype(np.uint64) << np.uint64(32)
        low |= np.arange(len(low), dtype=np.uint64)
        span = 1
        while span < reach:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        places = (low[:size] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], size) - 1
        yield from zip((places[first] + begin).tolist(), (first + begin).tolist(), (last + begin).tolist(), strict=True)


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """One row an anchor: its starts, how far it lies behind the first, and the
    ranks of the prefix they share and of all their bytes."""
    reach, gram = _window(length)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in _ANCHOR_COLUMNS.split(", ")]
        rank = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
                data = text.encode()
                for place, first, last in anchors(data, length, reach, gram):
                    rows.append((doc_id, key, first, last - first + 1, place - first,
                                 rank(data[place:place + length - reach + 1]),
                                 rank(data[first:last + length], seed=place - first)))
                if len(rows) > 200_000:
                    yield _frame(rows, names)
                    rows = []
            yield _frame(rows, names)

    return docs.mapInPandas(run, _ANCHOR_COLUMNS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    columns = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {x: [] for x in names}
    for x in ("prefix", "whole"):
        columns[x] = np.array(columns[x], np.uint64).view(np.int64)
    return pd.DataFrame(columns)


def _settle(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank groups of starts: those whose bytes recur, and one group for each
    distinct string that a narrower round has to look at again.

    ``weight`` is 2 for a group that is known to recur, and only goes along
    because others can be equal to a part of it."""
    at = F.struct("doc_id", "text_key", "start")
    classes = materialize(groups.groupBy("prefix", "whole").agg(F.sum("weight").alias("seen"), F.min(at).alias("first")),
                          "ranks")
    again = materialize(classes.groupBy("prefix").agg(F.count(F.lit(1)).alias("strings"), F.min("seen").alias("least"))
                        .where("strings > 1 AND least = 1").select("prefix"), "open")
    recurring = groups.where("weight = 1").join(classes.where("seen > 1").select("prefix", "whole"), ["prefix", "whole"])
    left = (groups.drop("weight").join(classes, ["prefix", "whole"]).where(at == F.col("first"))
            .join(again, "prefix").withColumn("weight", F.least("seen", F.lit(2))))
    return recurring.select("doc_id", "text_key", "start", "starts"), left


def _groups(blocks: DataFrame, length: int, size: int) -> DataFrame:
    """The starts of each block in groups of ``size`` by distance to the anchor,
    with ranks. ``block`` is the start of the block that has the bytes."""
    n = F.col("n")
    skip = F.greatest(F.col("lead") - (n + 1) * size + 1, F.lit(0))
    starts = F.least(F.col("lead") - n * size, F.col("starts") - 1) - skip + 1
    shared = F.col("lead") - n * size
    low = F.floor((F.col("lead") - F.col("starts") + 1) / size)
    return (blocks.withColumn("n", F.explode(F.sequence(low, F.floor(F.col("lead") / size))))
            .select("doc_id", "text_key", F.col("start").alias("block"), (F.col("start") + skip).cast("int").alias("start"),
                    starts.cast("int").alias("starts"), (F.col("lead") - skip).cast("int").alias("lead"), "weight",
                    F.xxhash64(_bytes(shared, F.lit(length - size + 1))).alias("prefix"),
                    F.xxhash64(_bytes(skip, starts + length - 1), shared - skip).alias("whole")))


def _bytes(skip: Column, count: Column) -> Column:
    return F.substring(F.col("bytes"), (skip + 1).cast("int"), count.cast("int"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, text_key, spans) for every text with a string of ``length``
    bytes that also starts anywhere else; spans are (start, end) byte offsets
    that cover all such strings, in order and apart from each other.

    Equal rows count as two places. Rows without text, or with a shorter one,
    have no spans."""
    texts = keyed(docs).where(F.octet_length("text") >= length)
    found = anchor_table(texts, length)
    common = materialize(found.groupBy("prefix").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1").select("prefix"),
                         "prefixes")
    groups = materialize(found.join(common, "prefix").withColumn("weight", F.lit(1)), "anchors")
    spans, left = _settle(groups)
    left = materialize(left, "left")
    wanted = broadcast_if_small(left.select("doc_id").distinct())
    size = F.col("starts") + length - 1
    blocks = (texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"])
              .withColumn("bytes", F.col("text").cast("binary")).drop("text").join(left, ["doc_id", "text_key"])
              .withColumn("bytes", _bytes(F.col("start"), size)))
    for step in ROUNDS:
        blocks = materialize(blocks.select("doc_id", "text_key", "start", "starts", "lead", "weight", "bytes"), "blocks")
        groups = materialize(_groups(blocks, length, step), "groups")
        more, left = _settle(groups)
        spans = spans.unionByName(more)
        if step > 1:
            part = left.select("doc_id", "text_key", F.col("start").alias("at"), F.col("starts").alias("count"),
                               F.col("lead").alias("behind"), F.col("weight").alias("times"), F.col("block").alias("start"))
            blocks = (blocks.join(part, ["doc_id", "text_key", "start"])
                      .withColumn("bytes", _bytes(F.col("at") - F.col("start"), F.col("count") + length - 1))
                      .select("doc_id", "text_key", F.col("at").alias("start"), F.col("count").alias("starts"),
                              F.col("behind").alias("lead"), F.col("times").alias("weight"), "bytes"))
    ends = F.struct("start", (F.col("start") + size).alias("end"))
    return (spans.select("doc_id", "text_key", ends.alias("span")).groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_set("span")).alias("spans"))
            .withColumn("spans", _merged(F.col("spans"))))


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def merge(column: pd.Series) -> pd.Series:
        def one(spans):
            out = []
            for x in spans:
                if out and x["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], x["end"])
                else:
                    out.append({"start": x["start"], "end": x["end"]})
            return out
        return column.map(one)

    return merge(spans)


def cut(data: bytes, spans) -> bytes:
    """``data`` without the spans."""
    kept, at = [], 0
    for x in spans:
        kept.append(data[at:x["start"]])
        at = x["end"]
    return b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with all repeated passages cut from ``text``.

    A character that a cut leaves only a part of goes too. ``n_chars``, where
    there is one, follows the new text; rows and other columns stay."""
    @F.pandas_udf("string")
    def kept(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([x if s is None else cut(x.encode(), s).decode(errors="ignore")
                          for x, s in zip(text, spans, strict=True)], dtype=object)

    spans = free_name(docs, "spans")
    out = attach(docs, materialize(repeated_spans(docs, length), "spans"), "spans", spans)
    out = out.withColumn("text", kept.asNondeterministic()("text", spans))  # once, though n_chars uses it too
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(size))
    return out.select(*docs.columns)


def removal_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                data = text.encode() if text else b""
                spans = spans if spans is not None else []
                left = cut(data, spans)
                out.append((doc_id, len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select("doc_id", "text")
    return attach(docs, materialize(repeated_spans(docs, length), "spans"), "spans", "spans").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
