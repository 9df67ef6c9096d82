"""Near-duplicate texts: circulant MinHash, banding, exact Jaccard check."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.rows import attach, free_name, id_key
from reelstats.llm.shingles import shingle_set
from reelstats.sources.stages import materialize

# Coordinates a band, and the chance that a pair at the threshold shares no band.
BAND_ROWS = 5
MISSED = 1e-7
# Texts of a bucket that all its other texts are compared with first.
HUBS = 4
# Texts of a block, and shingles that are looked at together when blocks are compared.
TEXTS = 400
_COLUMNS = 1 << 13
_BLOCK = 1 << 15


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the ring of 32-bit numbers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def circulant_signature(names: np.ndarray, coordinates: int) -> np.ndarray:
    """All coordinates from two permutations: the first places the shingles on
    the ring, the second orders the ring, turned by one place a coordinate."""
    places = _permute((names >> np.uint64(32)).astype(np.uint32) ^ names.astype(np.uint32))
    turns = np.arange(coordinates, dtype=np.uint32)
    out = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for lo in range(0, len(places), _BLOCK):
        part = places[lo:lo + _BLOCK]
        step = max(1, _BLOCK // len(part))
        for k in range(0, coordinates, step):
            ordered = _permute(part[None, :] + turns[k:k + step, None])
            np.minimum(out[k:k + step], ordered.min(axis=1), out=out[k:k + step])
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key a band; the band's number is part of it."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in signature.reshape(bands, rows).T:
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, digest, bands): digest names the whole set
    and is null, like bands, where the text has no word."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                names = shingle_set(text, shingle_words)
                keys = band_keys(circulant_signature(names, bands * rows), bands, rows) if len(names) else None
                out.append((len(names), xxhash.xxh3_128_digest(names.tobytes()) if len(names) else None, keys))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [x[0] for x in out],
                                "digest": [x[1] for x in out], "bands": [x[2] for x in out]})

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        run, "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, names) of the rows of (doc_id, text, digest) whose set the
    digest names."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, digest in zip(batch["doc_id"], batch["text"], batch["digest"], strict=True):
                names = shingle_set(text, shingle_words)
                if xxhash.xxh3_128_digest(names.tobytes()) == digest:
                    out.append((doc_id, names.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "names"])

    rows = docs.select("doc_id", "text", "digest")
    return rows.mapInPandas(run, "doc_id long, names array<long>")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Texts are linked when 100 * intersection >= min_percent * union of their
    shingle sets; component_id is the smallest doc_id that links lead to, and
    kept marks the row that has it. Equal sets count as one text from the start.
    Every two texts that share a bucket of a band are compared on their full
    sets, unless other links have joined them already. So work stays linear in the
    size of a group of copies, while texts that are alike but not linked are
    compared pair by pair.

    Texts without words (null, empty, white space) link with nothing. Rows that
    repeat an id share its component when their texts link; a row without id
    never lends its id, and is its own component (null) and kept if alone.
    """
    return _grouped(docs, shingle_words, min_percent).drop("text_key")


def _grouped(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """``near_duplicates`` with text_key, which tells apart rows that share an id."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - (min_percent / 100) ** BAND_ROWS))
    signed = materialize(signatures(docs, shingle_words, bands, BAND_ROWS), "signatures")
    texts = materialize(signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
                        .groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                        .select("digest", F.col("first.doc_id").alias("node"), "first.bands"), "texts")

    found = _linked(texts, docs, shingle_words, min_percent).withColumnRenamed("component", "component_id")
    classes = materialize(texts.select("digest", "node").join(found, "node", "left")
                          .select("digest", F.coalesce("component_id", "node").alias("component_id")), "classes")
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "text_key", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def _linked(texts: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(node, component) of the texts that have a link.

    First the most central texts of a bucket, its hubs, are compared with all others.
    That joins groups of copies in linear work. What is left of buckets with texts of
    several components is then compared block by block."""
    members = _members(texts)
    pairs = _candidates(members, HUBS)
    sets = _sets(pairs, texts, docs, shingle_words)
    found = materialize(connected_components(_confirmed(pairs, sets, min_percent)), "components")
    links = materialize(_block_links(_unsettled(members, HUBS, found), sets, min_percent), "block-links")
    if links.isEmpty():
        return found
    known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return materialize(connected_components(links.unionByName(known)), "components")


def block_components(names: list[np.ndarray], groups: np.ndarray, min_percent: int) -> np.ndarray:
    """For each of a block's shingle sets the place of the first one that links lead to.
    Sets of one group count as linked already, and are not compared."""
    sizes = np.array([len(x) for x in names])
    low, high = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    alike = groups[:, None] == groups
    open_pairs = ~alike & (100 * low >= min_percent * high)
    use = np.flatnonzero(open_pairs.any(axis=1))
    if len(use):
        owner = np.repeat(np.arange(len(use)), sizes[use])
        _, column, count = np.unique(np.concatenate([names[k] for k in use]), return_inverse=True, return_counts=True)
        shared = count > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(use), len(use)), np.float32)
        for start in range(0, int(shared.sum()), _COLUMNS):
            some = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
            has = np.zeros((len(use), _COLUMNS), np.float32)
            has[owner[some], column[some] - start] = 1
            common += has @ has.T
        linked = common * (100 + min_percent) >= np.add.outer(sizes[use], sizes[use]) * min_percent
        alike[np.ix_(use, use)] |= linked & open_pairs[np.ix_(use, use)]
    first = np.arange(len(names))
    while True:
        lower = np.where(alike, first, len(first)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _block_links(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """(a, b): links that join the texts of ``members`` as all links between texts of a
    bucket would.

    Texts that are alike share many buckets. A bucket goes by its most central text, so
    these buckets are one group, and two texts are compared once for each such text. A
    large group is cut into blocks, and each two blocks are one piece of work."""
    central = members.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "node")).alias("first"))
    groups = materialize(members.join(central, "bucket").select(F.col("first.node").alias("group"), "node", "component").distinct(), "groups")
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").alias("block")
    parts = (groups.join(blocks, "group").select("group", "node", "component", "blocks", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .where("block != other OR blocks = 1")
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names = [np.asarray(x, np.int64) for x in rows["names"]]
        first = block_components(names, rows["component"].to_numpy(), min_percent)
        node, moved = rows["node"].to_numpy(), first != np.arange(len(first))
        return pd.DataFrame({"a": node[first[moved]], "b": node[moved]})

    return parts.join(sets, "node").groupBy("group", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def _members(texts: DataFrame) -> DataFrame:
    """(bucket, node, size, weight, component) of the texts in buckets of several;
    weight is the number of bucket neighbours, and each text is a component."""
    members = materialize(texts.select("node", F.explode("bands").alias("bucket")), "members")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(shared, "bucket"), "shared")
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    return materialize(members.join(central, "node").withColumn("component", F.col("node")), "weighted")


def _hubs(members: DataFrame, count: int) -> DataFrame:
    """(bucket, hub, home) of the ``count`` most central texts of each bucket."""
    order = Window.partitionBy("bucket").orderBy(F.desc("weight"), "node")
    return (members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
            .select("bucket", F.col("node").alias("hub"), F.col("component").alias("home")))


def _candidates(members: DataFrame, count: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of a bucket's texts and its hubs in other
    components."""
    hubs = materialize(_hubs(members, count), "hubs")
    return materialize(members.join(hubs, "bucket").where("component != home")
                       .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
                       .distinct(), "pairs")


def _unsettled(members: DataFrame, count: int, found: DataFrame) -> DataFrame:
    """``members`` without the hubs that have been compared, with the components
    found since, in buckets that still hold texts of several components."""
    left = members.where(F.col("size") > count + 1)
    hubs = _hubs(left, count).select("bucket", F.col("hub").alias("node"))
    left = materialize(left.drop("component").join(hubs, ["bucket", "node"], "left_anti").join(found, "node", "left")
                       .select("bucket", "node", (F.col("size") - count).alias("size"), "weight",
                               F.coalesce("component", "node").alias("component")), "left")
    mixed = (left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    return materialize(left.join(mixed, "bucket"), "unsettled")


def _sets(pairs: DataFrame, texts: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(node, names): the full shingle sets of all texts in pairs."""
    nodes = (pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
             .join(texts.select("node", "digest"), "node").withColumnRenamed("node", "doc_id"))
    return materialize(shingle_sets(docs.select("doc_id", "text").join(nodes, "doc_id"), shingle_words)
                       .select(F.col("doc_id").alias("node"), "names"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("names").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("names").alias("right")), "b")
            .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
            .where(F.col("common") * (100 + min_percent) >= F.col("total") * min_percent)
            .select("a", "b"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Rows that are equal in id and text are one document. Texts without words all
    stay, and so do different texts that share the smallest id of a group."""
    found = (_grouped(docs, shingle_words, min_percent).groupBy(id_key().alias("doc_id"), "text_key")
             .agg(F.struct(F.bool_and("kept").alias("kept"),
                           ((F.count(F.lit(1)) > 1) & (F.max("n_shingles") > 0)).alias("repeated")).alias("verdict"))
             .where("NOT verdict.kept OR verdict.repeated"))
    found = materialize(found, "verdicts")
    name = free_name(docs, "verdict")
    rows = attach(docs, found, "verdict", name)
    once = rows.where(F.col(name).isNull())
    if found.where("verdict.kept").head(1):
        once = once.unionByName(rows.where(F.col(f"{name}.kept")).dropDuplicates(["doc_id", "text"]))
    return once.select(*docs.columns)
