"""Groups of spellings: words that differ by one character, and the usual form.

Words with the same counts of letters from each letter group share a leaf of a trie
whose levels are the groups. An inserted letter raises one count by one, a deleted one
lowers one, a replaced one does both or nothing. So a depth-first search that may go one
count too high once and one too low once reaches every near word, and only words in the
leaves that it reaches are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.stages import materialize

MIN_LETTERS = 7
# How many times as frequent as a word its usual form is, at least.
USUAL = 10
# One deletion is made in one of so many words of a document.
DAMAGED = 31
# Letter groups, one a level of the trie.
_GROUPS = ["e", "a", "io", "n", "u", "r", "t", "s", "dl", "ch", "mg", "pbfv", "kqjwxyz"]
# Distinct words that a task counts at once.
_COUNTED = 300_000
# Subtrees of so few words are compared without going deeper.
_FEW = 24


def level(letter: str) -> int:
    """The letter group of a character; others than a-z are in the last one."""
    return next((k for k, x in enumerate(_GROUPS) if letter in x), len(_GROUPS))


_LEVEL = np.array([level(chr(x)) for x in range(256)])


def is_near(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def recorded(run: str, seed: int) -> str:
    """A lower-cased run of letters as it is counted: a checksum of the document (whose
    own checksum is ``seed``) and the run decides whether one letter is lost."""
    h = zlib.crc32(run.encode(), seed)
    return run if h % DAMAGED else run[:h % len(run)] + run[h % len(run) + 1:]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of at least ``MIN_LETTERS`` letters that occur twice. Null
    texts have no words; a missing doc_id counts as an empty one."""
    letters = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")

    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame(list(counts.items()), columns=["word", "n"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                seed = zlib.crc32(f"{doc_id}:".encode())
                # lower() of bytes changes A-Z only
                for word, n in Counter(letters.findall(text.encode().lower().decode())).items():
                    counts[recorded(word, seed)] += n
                if len(counts) > _COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    texts = docs.where("text IS NOT NULL").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return (texts.mapInPandas(run, "word string, n long").where(F.length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group each word has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    levels = _LEVEL[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    width = len(_GROUPS) + 1
    place = np.repeat(np.arange(len(words)), sizes) * width + levels
    return np.bincount(place, minlength=len(words) * width).reshape(-1, width).astype(np.int16)


def trie_search(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (k, j), k before j in the trie's order, of words whose letter counts may
    differ by one edit. Node by node, all words go down the trie of all words together,
    each as far as its budget of one surplus and one deficit lets it."""
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    none = np.zeros(len(order), bool)
    stack = [(0, 0, len(order), np.arange(len(order)), none, none)]
    while stack:
        depth, low, high, who, more, less = stack.pop()
        who, more, less = (x[who < high] for x in (who, more, less))
        if depth == counts.shape[1] or high - low <= _FEW:
            gap = counts[who, None, depth:] - counts[None, low:high, depth:]
            fits = (np.maximum(gap, 0).sum(axis=2) + more[:, None] <= 1) & (np.maximum(-gap, 0).sum(axis=2) + less[:, None] <= 1)
            k, j = np.nonzero(fits & (who[:, None] < np.arange(low, high)))
            yield order[who[k]], order[low + j]
            continue
        column = counts[low:high, depth]
        starts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
        for begin, end in zip(starts, starts[1:], strict=False):
            gap = counts[who, depth] - column[begin]
            goes = (gap == 0) | (gap == 1) & ~more | (gap == -1) & ~less
            stack.append((depth + 1, low + begin, low + end, who[goes], (more | (gap == 1))[goes], (less | (gap == -1))[goes]))


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): each pair of near words of (word, n), once.

    One edit leaves one half of a word as it is. So words meet by their first and by
    their last half, split by the length of the shorter word of a pair, and each such
    group has a trie. A group's words share half of their letters and nearly their
    length, which bounds its size."""
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    half = F.floor(F.col("shorter") / 2).cast("int")
    ends = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")),
                             F.struct(F.lit(1).alias("side"), F.expr("right(word, shorter - floor(shorter / 2))").alias("half")))).alias("end")
    rows = words.select("word", "n", shorter).select("word", "n", "shorter", ends).select("shorter", "end.side", "end.half", "word", "n")

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        words, n, shorter, side, half = (rows[x].tolist() for x in ("word", "n", "shorter", "side", "half"))
        keys = list(zip(shorter, side, half, strict=True))
        starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]] + [len(keys)]
        counts, out = letter_counts(words), []
        for low, high in zip(starts, starts[1:], strict=False):
            if high - low < 2:
                continue
            size, cut = shorter[low], shorter[low] // 2
            for who, near in trie_search(counts[low:high]):
                for k, j in zip((who + low).tolist(), (near + low).tolist(), strict=True):
                    a, b = words[k], words[j]
                    # Pairs of two longer words, and those with both halves alike, are met elsewhere too.
                    if size in (len(a), len(b)) and is_near(a, b) and not (side[low] and a[:cut] == b[:cut]):
                        out.append((a, n[k], b, n[j]))
        return pd.DataFrame(out, columns=["a", "n_a", "b", "n_b"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows.iloc[-1]
            open_group = (rows["half"] == last["half"]) & (rows["side"] == last["side"]) & (rows["shorter"] == last["shorter"])
            yield pairs(rows[~open_group])
            rest = rows[open_group]
        if rest is not None:
            yield pairs(rest)

    return (rows.repartition("shorter", "side", "half").sortWithinPartitions("shorter", "side", "half")
            .mapInPandas(search, "a string, n_a long, b string, n_b long"))


def variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of all words of ``docs``.

    form is the most frequent near word (the first in code-point order of several), if
    it is ``USUAL`` times as frequent as the word; root is where forms lead to from the
    word, itself if it has none."""
    words = materialize(count_words(docs), "words")
    pairs = materialize(near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    near = materialize(best.select("word", "n_near", F.when(-F.col("best.col1") >= USUAL * F.col("n"), usual).alias("usual")), "forms")
    return (words.join(near, "word", "left").join(_roots(near.where("usual IS NOT NULL").select("word", "usual.form")), "word", "left")
            .select("word", "usual.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "usual.form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps (word, form) end. A form is ``USUAL`` times as
    frequent as its word, so there are few steps, and each round doubles them."""
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        after = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not ways.where("moved").head(1):
            return ways.drop("moved")
        ways = ways.drop("moved")
