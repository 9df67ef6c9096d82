"""Quality of texts by a linear-chain conditional random field over their lines.

Each line is good or bad. Its look (length, kinds of characters, repeated words) and
that of the lines beside it speak for one of the two, and learned transitions say how
likely a line is like the one before it. A document's quality is the length-weighted
share of its good lines, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training: documents of each label, their longest text, passes, and how often the
# lines of bad documents are labelled anew.
DOCUMENTS = 1500
MAX_CHARS = 100_000
PASSES = 40
ROUNDS = 3
_BINS = 12
# Bytes of text that are looked at together. A longer line counts as several.
_TOGETHER = 1 << 20
_SPACE, _UPPER, _LOWER, _DIGIT, _PUNCTUATION, _SYMBOL, _OTHER = range(7)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[33:127] = _SYMBOL
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[65:91], kinds[97:123], kinds[48:58] = _UPPER, _LOWER, _DIGIT
    kinds[list(b".,;:!?'\"()-")] = _PUNCTUATION
    return kinds


_KIND = _kinds()
_NAMES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)


def look(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the lines of ``data`` that have a word: their numbers, their bytes, and one
    row of figures each."""
    raw = np.frombuffer(data, np.uint8)
    kind = _KIND[raw]
    breaks = np.flatnonzero(raw == 10)
    solid = kind != _SPACE
    edge = np.diff(solid.astype(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(begin):
        return np.empty(0, int), np.empty(0), np.empty((0, 11))
    owner = np.searchsorted(breaks, begin)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    line = owner[first]
    words = np.diff(first, append=len(begin))
    last = np.append(first[1:], len(begin)) - 1
    low, high = begin[first], end[last]
    total = [np.zeros(len(raw) + 1, np.int32) for _ in range(7)]
    for k in range(1, 7):
        np.cumsum(kind == k, out=total[k][1:])
    count = [x[high] - x[low] for x in total]
    visible = np.maximum(sum(count[1:]), 1)
    place = np.arange(len(raw), dtype=np.uint64)
    place[solid] -= np.repeat(begin, end - begin).astype(np.uint64)
    name = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(np.where(solid, _NAMES[raw] * (2 * place + 1), 0), dtype=np.uint64, out=name[1:])
    name = name[end] - name[begin]
    at = np.repeat(np.arange(len(line)), words)
    keys = np.sort((at.astype(np.uint64) << np.uint64(36)) | (name >> np.uint64(28)))
    distinct = np.bincount((keys[np.diff(keys, prepend=keys[0] + 1) != 0] >> np.uint64(36)).astype(int), minlength=len(line))
    again = np.zeros(len(begin))
    again[1:] = (name[1:] == name[:-1]) & (at[1:] == at[:-1])
    size = (high - low).astype(float)
    figures = np.stack([
        np.log2(size), count[_UPPER] / np.maximum(count[_UPPER] + count[_LOWER], 1), count[_DIGIT] / visible,
        count[_SYMBOL] / visible, count[_PUNCTUATION] / visible, count[_OTHER] / visible, visible / words,
        distinct / words, np.bincount(at, again, len(line)) / words, kind[end[last] - 1], kind[low]], axis=1)
    return line, size, figures


@dataclass
class Lines:
    """Lines of several documents, one after the other: the document of each, its
    bytes and its figures."""
    owner: np.ndarray
    size: np.ndarray
    figures: np.ndarray


def lines_of(texts: list[str | None]) -> Lines:
    """The lines of whole texts that have a word."""
    data = [(x or "").encode() for x in texts]
    breaks = np.array([x.count(b"\n") + 1 for x in data], int)
    data, at, line, found = b"\n".join(data), 0, 0, []
    while at < len(data):
        end = at + _TOGETHER
        if end < len(data):
            end = data.rfind(b"\n", at, end) + 1 or data.rfind(b" ", at, end) + 1 or end
        number, size, figures = look(data[at:end])
        found.append((number + line, size, figures))
        line += data.count(b"\n", at, end)
        at = end
    line, size, figures = map(np.concatenate, zip(*found or [look(b"")], strict=True))
    return Lines(np.searchsorted(np.cumsum(breaks), line, side="right"), size, figures)


def _products(steps: np.ndarray) -> np.ndarray:
    """Products of each 2 x 2 matrix with all before it, up to a factor. Doubling the
    reach each time takes few steps for any number of matrices."""
    out, reach = steps.copy(), 1
    while reach < len(out):
        left, right = out[:-reach], out[reach:]
        out[reach:] = left[:, :, :1] * right[:, :1] + left[:, :, 1:] * right[:, 1:]
        out /= out.sum(axis=(1, 2), keepdims=True)
        reach *= 2
    return out


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains together: each line's probabilities of bad and
    good, and the expected number of each transition. ``first`` marks the lines that
    begin a chain; any label may follow any other there."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.where(first[:, None, None], 1.0, np.exp(moves - moves.max()))
    steps = step * local[:, None, :]
    forward = _products(steps).sum(axis=1)
    forward /= forward.sum(axis=1, keepdims=True)
    backward = np.ones_like(forward)
    backward[:-1] = _products(steps[:0:-1].transpose(0, 2, 1))[::-1].sum(axis=1)
    backward /= backward.sum(axis=1, keepdims=True)
    out = forward * backward
    pairs = forward[:-1, :, None] * steps[1:] * backward[1:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return out / out.sum(axis=1, keepdims=True), pairs[~first[1:]].sum(axis=0)


@dataclass
class QualityModel:
    """Bin edges of the figures, weights (of the line before, the line and the line
    after; figure; bin), transitions, and the curve from bad shares to probabilities."""
    edges: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: np.ndarray

    def bins(self, lines: Lines) -> np.ndarray:
        """The bin of each figure of the line before, the line and the line after, as
        places in the flat weights; beside the ends of a document is a bin of its own."""
        own = np.stack([np.searchsorted(e, x) for e, x in zip(self.edges, lines.figures.T, strict=True)], axis=1)
        before, after = np.full_like(own, _BINS), np.full_like(own, _BINS)
        same = lines.owner[1:] == lines.owner[:-1]
        before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
        return np.concatenate([before, own, after], axis=1) + np.arange(3 * own.shape[1]) * (_BINS + 1)

    def bad(self, lines: Lines, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``marginals`` of the lines."""
        scores = self.weights[bins].sum(axis=1)
        return marginals(np.stack([scores, -scores], axis=1), np.diff(lines.owner, prepend=-1) != 0, self.moves)

    def scores(self, lines: Lines, documents: int) -> np.ndarray:
        """Each document's probability of being good; 0 without a word."""
        out = np.zeros(documents)
        if len(lines.owner):
            share = _bad_share(lines, self.bad(lines, self.bins(lines))[0][:, 0], documents)
            found = np.unique(lines.owner)
            out[found] = _curve(share[found], self.curve)
        return out


def _bad_share(lines: Lines, bad: np.ndarray, documents: int) -> np.ndarray:
    size = np.bincount(lines.owner, lines.size, documents)
    return np.bincount(lines.owner, lines.size * bad, documents) / np.maximum(size, 1)


def _odds(share: np.ndarray) -> np.ndarray:
    return np.log((share + 0.01) / (1.01 - share))


def _curve(share: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(curve[0] + curve[1] * _odds(share), -30, 30)))


def _fit_curve(share: np.ndarray, good: np.ndarray) -> np.ndarray:
    """A logistic curve by Newton's method, drawn a little to a plain one."""
    x = np.stack([np.ones_like(share), _odds(share)], axis=1)
    plain = np.array([0.0, 1.0])
    curve = plain.copy()
    for _ in range(20):
        p = 1 - _curve(share, curve)
        slope = x.T @ (1 - good - p) - (curve - plain)
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return curve


def train(texts: list[tuple[str, int]]) -> QualityModel | None:
    """A model from (text, quality) pairs, quality 1 or 0; None without a word.

    Lines start with their document's label. A bad document can have good lines, so its
    lines are then labelled anew by the model, all but its worst one."""
    lines = lines_of([x for x, _ in texts])
    if not len(lines.owner):
        return None
    good = np.array([y for _, y in texts], float)
    # Half of the edges part lines evenly, half part the values that occur, for rare looks.
    even = np.linspace(0, 1, _BINS // 2 + 1)[1:]
    edges = np.array([np.sort(np.concatenate([np.quantile(x, even[:-1]), np.quantile(np.unique(x), even)])) for x in lines.figures.T])
    width = 3 * lines.figures.shape[1] * (_BINS + 1)
    model = QualityModel(edges, np.zeros(width), np.zeros((2, 2)), np.array([0.0, 1.0]))
    bins = model.bins(lines)
    first = np.diff(lines.owner, prepend=-1) != 0
    label = good[lines.owner] == 1
    for _ in range(ROUNDS):
        memory = [np.zeros(width), np.zeros((2, 2))]
        truth = np.stack([~label, label], axis=1).astype(float)
        seen = truth[:-1][~first[1:]].T @ truth[1:][~first[1:]]
        for _ in range(PASSES):
            guess, pairs = model.bad(lines, bins)
            missed = np.repeat(truth[:, 0] - guess[:, 0], bins.shape[1])
            slope = 2 * np.bincount(bins.ravel(), missed, width) - model.weights
            for values, change, sums in ((model.weights, slope, memory[0]), (model.moves, seen - pairs - model.moves, memory[1])):
                sums += change ** 2
                values += 0.2 * change / np.sqrt(sums + 1e-6)
        bad = model.bad(lines, bins)[0][:, 0]
        worst = np.zeros(len(texts))
        np.maximum.at(worst, lines.owner, bad)
        label = (good[lines.owner] == 1) | (bad < 0.5) & (bad < worst[lines.owner])
    known = np.unique(lines.owner)
    model.curve = _fit_curve(_bad_share(lines, bad, len(texts))[known], good[known])
    return model


def training_texts(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """(text, quality) of about ``DOCUMENTS`` of the ``labels`` (doc_id, quality) of each
    quality, by a hash of the id. Other values than 0 and 1, and texts that are empty or
    have over ``MAX_CHARS`` characters, are left out. The sample is drawn before texts are
    looked up, so texts are not moved."""
    rows = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {x["quality"]: x["count"] for x in rows.groupBy("quality").count().collect()}
    if not counts:
        return []
    shares = F.create_map(*[F.lit(y) for k, n in counts.items() for y in (k, DOCUMENTS / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(place < shares[F.col("quality")])
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(f"length(text) BETWEEN 1 AND {MAX_CHARS}")
    return [(x["text"], x["quality"]) for x in found.orderBy("doc_id", "text", "quality").collect()]


def with_quality(docs: DataFrame, model: QualityModel | None, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name``: how likely each whole text is good, 0 to 1.
    Texts without a word, and all texts if there is no model, get 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out, low, texts = np.zeros(len(batch)), 0, batch.tolist()
            while low < len(texts) and sent.value:
                high = size = 0
                while low + high < len(texts) and size < _TOGETHER:
                    size += len(texts[low + high] or "")
                    high += 1
                out[low:low + high] = sent.value.scores(lines_of(texts[low:low + high]), high)
                low += high
            yield pd.Series(out)

    # A filter on the result would else score every text a second time.
    return docs.withColumn(name, score.asNondeterministic()("text"))
