"""Packing of documents into training sequences of one length.

Whole windows of a long document are sequences of their own. What remains of each
document is a length; the histogram of these lengths, in steps of ``GRID`` tokens,
is all that planning needs, so it takes the same time for any number of documents:

1. enumerate the combinations of up to three lengths that fill a window,
2. find by non-negative least squares how often to use each to match the histogram,
3. round down, and pack what is left greedily, largest first, cutting a document
   where nothing whole fits a gap.

The plan says, for the n-th document of each length, which sequences it goes to.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.encoding import encoder, tokenizer_text
from reelstats.operators.common import broadcast_if_small
from reelstats.sources.stages import materialize

GRID = 8
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, place int")


def combinations(cells: int) -> list[tuple[int, ...]]:
    """Up to three lengths that add up to ``cells``, largest first."""
    out = [(cells,)] + [(cells - b, b) for b in range(1, cells // 2 + 1)]
    return out + [(cells - b - c, b, c) for c in range(1, cells // 3 + 1) for b in range(c, (cells - c) // 2 + 1)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int) -> np.ndarray:
    """x >= 0 that makes |a x - b| small: the column that helps most joins the
    active ones, which are solved for; those that would turn negative leave."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, b.max()):
            break
        active[best] = True
        while active.any():
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[columns] = solved
                break
            low = solved <= 0
            share = np.min(x[columns][low] / np.maximum(x[columns][low] - solved[low], 1e-12))
            x[columns] += share * (solved - x[columns])
            active &= x > 1e-9
            x[~active] = 0
    return x


class Plan:
    """Where each document's remainder goes.

    ``slots[length]``: (first, count, from, to, sequence, place). The documents
    numbered first to first + count - 1 of that length put their tokens ``from``
    to ``to`` (None: the end), counted in cells, into sequences ``sequence``,
    ``sequence`` + 1 and so on, as piece number ``place``."""

    def __init__(self, histogram: dict[int, int], cells: int):
        self.slots: dict[int, list[tuple]] = defaultdict(list)
        self.sequences = 0
        left, used = Counter(histogram), Counter()
        for parts, times in self._repeats(histogram, cells):
            times = min(times, *(left[x] // n for x, n in Counter(parts).items()))
            if times:
                for place, x in enumerate(parts):
                    self.slots[x].append((used[x], times, 0, None, self.sequences, place))
                    used[x] += times
                    left[x] -= times
                self.sequences += times
        self._greedy([[x, n, x, used[x], 0] for x, n in sorted(left.items()) if n], cells)

    @staticmethod
    def _repeats(histogram: dict[int, int], cells: int) -> list[tuple[tuple[int, ...], int]]:
        usable = [x for x in combinations(cells) if all(y in histogram for y in x)]
        if not usable:
            return []
        a = np.zeros((cells, len(usable)))
        for k, parts in enumerate(usable):
            for x in parts:
                a[x - 1, k] += 1
        wanted = np.array([histogram.get(x + 1, 0) for x in range(cells)], float)
        times = np.floor(non_negative_least_squares(a, wanted, 2 * cells) + 1e-6).astype(int)
        return sorted(((usable[k], int(times[k])) for k in np.flatnonzero(times)), key=lambda x: (-x[1], x[0]))

    def _greedy(self, runs: list[list[int]], cells: int) -> None:
        """``runs``: [cells left, documents, length, first document, cells gone].

        Fills one window with the largest pieces that fit, cutting one for the
        last gap, and repeats it as often as the runs allow."""
        while runs:
            room, taken, free = cells, [], [r[1] for r in runs]
            while room and any(free):
                open_runs = [k for k, n in enumerate(free) if n]
                fits = [k for k in open_runs if runs[k][0] <= room]
                k = max(fits or open_runs, key=lambda k: runs[k][0])
                size = min(room, runs[k][0])
                taken.append((k, size))
                free[k] -= 1
                room -= size
            uses = Counter(k for k, _ in taken)
            times = min(runs[k][1] // n for k, n in uses.items())
            for place, (k, size) in enumerate(taken):
                rest, _, length, first, gone = runs[k]
                end = None if size == rest else gone + size
                self.slots[length].append((first, times, gone, end, self.sequences, place))
                if end is not None:
                    runs.append([rest - size, times, length, first, end])
                runs[k][1] -= times
                runs[k][3] += times
            self.sequences += times
            runs = [r for r in runs if r[1]]

    def find(self, length: int, number: int) -> list[tuple[int, int | None, int, int]]:
        """(from, to, sequence, place) of a document, in the order of its text."""
        return sorted((low, high, sequence + number - first, place)
                      for first, count, low, high, sequence, place in self.slots[length] if first <= number < first + count)


def _token_table(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """Ids of each document, with its number among those of its task: among
    equal remainders (``number``) and in whole windows (``windows``)."""
    text = tokenizer_text(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task = encoder(text.value), TaskContext.get().partitionId()
        end, seen, windows = tokens.one(end_id), Counter(), 0
        for batch in batches:
            out = []
            for doc_id, words in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.encode(words) + end
                count = len(ids) // tokens.type.itemsize
                cells = -(-(count % window) // GRID)
                out.append((doc_id, ids, count, task, cells, seen[cells], windows))
                seen[cells] += 1
                windows += count // window
            yield pd.DataFrame(out, columns=["doc_id", "ids", "doc_tokens", "task", "cells", "number", "windows"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, ids binary, doc_tokens long, task int, cells int, number long, windows long")


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """Every token of ``docs`` in exactly one piece: (doc_id, start, length, ids,
    doc_tokens, sequence_id, place). Pieces of a sequence hold ``window`` tokens
    at most and follow each other by ``place``; ids are little-endian 32-bit
    numbers. Null and empty texts are just the end id; equal rows are packed as
    often as they occur."""
    table = materialize(_token_table(docs, tokenizer, end_id, window), "tokens")
    whole = F.floor(F.col("doc_tokens") / window)
    sizes = materialize(table.groupBy("task", "cells").agg(F.count(F.lit(1)).alias("documents"), F.sum(whole).alias("full")),
                        "lengths")
    histogram = {x["cells"]: x["n"] for x in sizes.where("cells > 0").groupBy("cells").agg(F.sum("documents").alias("n")).collect()}
    plan = Plan(histogram, window // GRID)
    first = plan.sequences
    before = Window.partitionBy("cells").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("full").alias("full"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = (sizes.select("task", "cells", F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("number_base"))
             .join(tasks.select("task", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("window_base")), "task"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in _PIECES.split(", ")]
        for batch in batches:
            out = []
            for x in batch.itertuples(index=False):
                ids = np.frombuffer(x.ids, np.dtype(f"<u{len(x.ids) // x.doc_tokens}")).astype("<u4")
                full = len(ids) // window
                cuts = [(k * window, (k + 1) * window, first + x.window_base + x.windows + k, 0) for k in range(full)]
                if x.cells:
                    cuts += [(full * window + low * GRID, len(ids) if high is None else full * window + high * GRID, sequence, place)
                             for low, high, sequence, place in plan.find(x.cells, x.number_base + x.number)]
                out += [(x.doc_id, low, high - low, ids[low:high].tobytes(), len(ids), sequence, place)
                        for low, high, sequence, place in cuts]
            yield pd.DataFrame(out, columns=names)

    return table.join(broadcast_if_small(bases), ["task", "cells"]).mapInPandas(run, _PIECES)


def with_offsets(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``offset``, where each starts in its sequence, for ``place``."""
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("place")


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """(sequence_id, length, ids, documents): training sequences, whose pieces are
    listed as (offset, doc_id, start, length)."""
    rows = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    whole = with_offsets(cut_pieces(docs, tokenizer, end_id, window)).groupBy("sequence_id").agg(
        F.sum("length").alias("length"), rows.alias("rows"))
    return whole.select("sequence_id", "length", F.expr("aggregate(rows.ids, cast('' as binary), (a, b) -> a || b)").alias("ids"),
                        F.expr("transform(rows, x -> struct(x.offset, x.doc_id, x.start, x.length))").alias("documents"))
