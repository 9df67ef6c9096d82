"""Language of texts by a linear-chain conditional random field over words.

Each line is a chain. A word's affixes, letter n-grams and whole form speak for
languages, and learned transitions say how likely the language changes from one
word to the next, so words in code-switched text get labels of their own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.stages import materialize

UNKNOWN = "und"
# Training: documents and lines of each language, length at which lines are split, passes.
DOCUMENTS = 400
LINES = 1500
MAX_LINE_CHARS = 2000
PASSES = 60
# Lines of any languages that make one training chain.
_JOINED = 3
_BUCKETS = 1 << 16
# Words that are labelled at once, and words whose weights a task remembers.
_TOGETHER = 200_000
_REMEMBERED = 400_000
# Mean length from which words are cut into stretches, and the length of these.
LONG_WORD = 30
STRETCH = 8
# Longer chains are labelled in parts, each with some words on both sides of it.
_PART = 2000
_BESIDE = 60
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def words_of(line: str) -> list[str]:
    """The words of a line. Where they are very long, as in writing without spaces, they
    are stretches of ``STRETCH`` characters."""
    found = line.split()
    if len(line) <= LONG_WORD * len(found):
        return found
    return [x[k:k + STRETCH] for x in found for k in range(0, len(x), STRETCH)]


def features(word: str) -> list[int]:
    """Buckets of a word's features; none for a word without letters."""
    core = _EDGES.sub("", word).lower()
    if not core:
        return []
    marked = f"^{core}$"
    found = [f"={core}", *(f"<{core[:n]}" for n in (1, 2, 3)), *(f">{core[-n:]}" for n in (1, 2, 3))]
    found += [marked[k:k + n] for n in (2, 3) for k in range(len(marked) - n + 1)]
    return [zlib.crc32(x.encode()) % _BUCKETS for x in found]


def posteriors(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that lie one after the other in ``scores``.

    Returns each word's probabilities of the labels, and the expected number of
    each transition. All chains advance together, the longest first."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    local, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves - moves.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for t in range(longest):
        at = starts[:active[t]] + t
        now = local[at] * (forward[at - 1] @ step) if t else local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        ahead = local[at + 1] * backward[at + 1]
        now = ahead @ step.T
        norm = (forward[at] * now).sum(axis=1, keepdims=True)
        pairs += step * (forward[at].T @ (ahead / norm))
        backward[at] = now / now.sum(axis=1, keepdims=True)
    out = forward * backward
    return out / out.sum(axis=1, keepdims=True), pairs


class WordFeatures:
    """Features of a list of words, to score all of them together. A word's score
    is the sum of its features' weights, scaled so that long words don't weigh
    more; words without letters score zero everywhere."""

    def __init__(self, words: list[str]):
        found = [features(w) for w in words]
        sizes = np.array([len(x) for x in found], int)
        self.words = len(words)
        self.owner = np.repeat(np.arange(len(found)), sizes)
        self.bucket = np.array([y for x in found for y in x], int)
        self.share = (8 / np.maximum(sizes, 1))[self.owner]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.owner, column[self.bucket] * self.share, self.words) for column in weights.T], axis=1)

    def slope(self, by_word: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.bucket, column[self.owner] * self.share, _BUCKETS) for column in by_word.T], axis=1)

    def learned(self, used: np.ndarray) -> np.ndarray:
        """The estimated share of each word's features that occurred in training, given
        the buckets ``used`` there; not a number for words without letters. Features that
        did not occur can fall into used buckets, so a single word's estimate may lie
        below 0; a text's mean is close."""
        taken = min(used.mean(), 0.99)
        share = np.bincount(self.owner, (used[self.bucket] - taken) / (1 - taken) * self.share / 8, self.words)
        return np.where(np.bincount(self.owner, minlength=self.words) > 0, share, np.nan)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    used: np.ndarray  # buckets that features of the training lines fall into


def train(lines: list[tuple[str, str]], passes: int = PASSES) -> LanguageModel | None:
    """A model from (language, line) pairs; None if there are none."""
    lines = [(language, words) for language, line in lines if (words := words_of(line))]
    languages = sorted({x[0] for x in lines})
    if not languages:
        return None
    chains = [lines[k:k + _JOINED] for k in range(0, len(lines), _JOINED)]
    sizes = np.array([sum(len(words) for _, words in x) for x in chains])
    vocabulary: dict[str, int] = {}
    words = np.array([vocabulary.setdefault(w, len(vocabulary)) for _, x in lines for w in x])
    labels = np.repeat([languages.index(x) for x, _ in lines], [len(x) for _, x in lines])
    found = WordFeatures(list(vocabulary))
    count = len(languages)
    truth = np.eye(count)[labels]
    inner = np.ones(len(words), bool)
    inner[np.cumsum(sizes) - 1] = False
    seen = truth[inner].T @ truth[np.flatnonzero(inner) + 1]
    weights, moves = np.zeros((_BUCKETS, count)), np.zeros((count, count))
    memory = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(passes):
        guess, pairs = posteriors(found.scores(weights)[words], sizes, moves)
        missed = truth - guess
        by_word = np.stack([np.bincount(words, missed[:, k], found.words) for k in range(count)], axis=1)
        for values, change, sums in ((weights, found.slope(by_word) - 0.1 * weights, memory[0]), (moves, seen - pairs - 0.1 * moves, memory[1])):
            sums += change ** 2
            values += 0.3 * change / np.sqrt(sums + 1e-6)
    return LanguageModel(languages, weights.astype(np.float32), moves, np.bincount(found.bucket, minlength=_BUCKETS) > 0)


def _sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` rows of each language by a hash ``key``, or all if it has fewer."""
    counts = {x["lang"]: x["count"] for x in rows.groupBy("lang").count().collect()}
    if not counts:
        return rows
    place = F.pmod(key, F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(y) for k, n in counts.items() for y in (k, size / n)])
    return rows.where(place < shares[F.col("lang")])


def training_lines(labelled: DataFrame) -> list[tuple[str, str]]:
    """A repeatable sample of (lang, line), about ``LINES`` of each language from
    about ``DOCUMENTS`` documents of it, in an order that mixes languages. Lines of
    over ``MAX_LINE_CHARS`` characters are split, between words where they can be."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    part = f"(?s).{{1,{MAX_LINE_CHARS}}}(?=\\s|\\z)|.{{1,{MAX_LINE_CHARS}}}"
    parts = F.flatten(F.transform(F.split("text", "\n"), lambda x: F.regexp_extract_all(x, F.lit(part), F.lit(0))))
    lines = materialize(_sample(labelled, F.xxhash64("text"), DOCUMENTS).select("lang", F.explode(parts).alias("line"))
                        .dropDuplicates(["lang", "line"]), "lines")
    order = F.xxhash64("line", F.lit(7))
    return [(x["lang"], x["line"]) for x in _sample(lines, order, LINES).orderBy(order, "lang").collect()]


class Labeller:
    """Word labels of many texts at once, with a memory of word scores."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)), np.float32)
        self.learned = np.empty(0, np.float32)

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word's values stand in ``scores`` and ``learned``."""
        if len(self.known) > _REMEMBERED:
            self.known, self.scores, self.learned = {}, self.scores[:0], self.learned[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            found = WordFeatures(new)
            self.scores = np.concatenate([self.scores, found.scores(self.model.weights).astype(np.float32)])
            self.learned = np.concatenate([self.learned, found.learned(self.model.used).astype(np.float32)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _scores(self, words: list[str]) -> np.ndarray:
        places = self._places(words)
        return self.scores[places]

    def shares(self, texts: list[str]) -> np.ndarray:
        """Each text's expected share of words in each language."""
        return self.label(texts)[0]

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's expected share of words in each language, and the mean share of
        learned features of its words."""
        lines = [(k, found) for k, text in enumerate(texts) for line in text.split("\n") if (found := words_of(line))]
        beside = []  # (line, words before its part, words of the part)
        if any(len(x) > _PART for _, x in lines):
            cut = [(k, x, low) for k, x in lines for low in range(0, len(x), _PART)]
            lines = [(k, x[max(0, low - _BESIDE):low + _PART + _BESIDE]) for k, x, low in cut]
            beside = [(n, min(low, _BESIDE), min(_PART, len(x) - low)) for n, (_, x, low) in enumerate(cut) if len(x) > _PART]
        count = len(self.model.languages)
        out = np.zeros((len(texts), count + 2))
        if not lines:
            return out[:, :count], out[:, -1]
        sizes = np.array([len(x) for _, x in lines])
        places = self._places([w for _, x in lines for w in x])
        scores, learned = self.scores[places], self.learned[places]
        guess, _ = posteriors(scores, sizes, self.model.moves.astype(np.float32))
        guess = np.column_stack([guess * scores.any(axis=1)[:, None], np.nan_to_num(learned), ~np.isnan(learned)])
        starts = np.cumsum(sizes) - sizes
        for n, before, own in beside:
            guess[starts[n]:starts[n] + before] = 0
            guess[starts[n] + before + own:starts[n] + sizes[n]] = 0
        np.add.at(out, [k for k, _ in lines], np.add.reduceat(guess, starts, axis=0))
        total = out[:, :count].sum(axis=1, keepdims=True)
        shares = np.divide(out[:, :count], total, out=np.full((len(out), count), 1 / count), where=total > 0)
        return shares, out[:, -2] / np.maximum(out[:, -1], 1)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def with_language(docs: DataFrame, model: LanguageModel | None, name: str = "language") -> DataFrame:
    """``docs`` with a column ``name``: (lang, score, learned), the language of most
    words of the whole text, its share, and how much of the words' affixes and letter
    groups occurred in training. ``learned`` is near 1 for text in the learned languages
    and near 0 for other scripts. Texts that are null or have no letter, and all texts if
    there is no model, get ``und``, 0 and 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double,learned:double>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(sent.value) if sent.value else None
        for batch in batches:
            lang, score, learned = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch))
            texts = [(k, x) for k, x in enumerate(batch) if labeller and _has_letter(x)]
            while texts:
                size, count = 0, 0
                while count < len(texts) and size < 6 * _TOGETHER:
                    size += len(texts[count][1])
                    count += 1
                found = labeller.label([x for _, x in texts[:count]])
                for (k, _), row, part in zip(texts[:count], *found, strict=True):
                    lang[k], score[k], learned[k] = labeller.model.languages[int(np.argmax(row))], row.max(), min(max(part, 0), 1)
                texts = texts[count:]
            yield pd.DataFrame({"lang": lang, "score": score, "learned": learned})

    # A filter on the result would else label every text a second time.
    return docs.withColumn(name, label.asNondeterministic()("text"))
