"""Repeatable splits: exact stratified shares, holdout balancing, and the
three-way train / test / holdout split.

Row choice uses a seeded 64-bit hash of the row id as a random key, so it
is the same whatever the partitioning. Only one hash bucket of a stratum is
ever ranked: a stratum holding a quarter of all rows is never sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.common import quantiles_from_counts, split_join
from reelstats.sources.stages import materialize

QUARTILES = {"c0": 0.0, "c1": 0.25, "c2": 0.5, "c3": 0.75, "c4": 1.0}


def stratum_cuts(rows: DataFrame, value: str = "rating") -> list[float]:
    """Distinct cut points at the 0/25/50/75/100 % quantiles (linear
    interpolation), found from value counts."""
    q = quantiles_from_counts(rows.withColumn("_all", F.lit(1)), "_all", value, QUARTILES)
    row = q.first()
    if row is None or row["n"] is None:
        return []
    return sorted({float(row[k]) for k in QUARTILES})


def stratum_of(value: str, cuts: list[float]):
    """Interval number of ``value``: closed on the right, lowest included."""
    if len(cuts) <= 1:
        return F.lit(1)
    expr = F.lit(len(cuts) - 1)
    for i in range(len(cuts) - 1, 0, -1):
        expr = F.when(F.col(value) <= F.lit(cuts[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def random_key(id_col: str, seed: int):
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def with_selection(rows: DataFrame, p: float, seed: int, id_col: str = "rating_id",
                   value: str = "rating", hash_bits: int = 10) -> DataFrame:
    """``rows`` with stratum and selected, as in ``stratified_split``.

    The last selected row of each stratum is found by counting hash buckets and ranking
    the rows of a single one. So rows are compared with that row where they are, and
    never sorted or moved. ``rows`` is read several times."""
    if not 0 < p < 1:
        raise ValueError("p must lie strictly between 0 and 1")
    keyed = rows.withColumn("stratum", stratum_of(value, stratum_cuts(rows, value))).withColumn("_h", random_key(id_col, seed))
    bucketed = keyed.withColumn("_bucket", F.shiftright(F.col("_h"), 64 - hash_bits))
    sizes = bucketed.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    every = Window.partitionBy("stratum")
    upto = F.sum("_size").over(every.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    take = F.ceil(F.round(F.sum("_size").over(every) * F.lit(float(p)), 9))
    edges = (sizes.select("stratum", "_bucket", (take - upto + F.col("_size")).alias("_rest"), "_size")
             .where("_rest > 0 and _rest <= _size").drop("_size"))
    order = Window.partitionBy("stratum").orderBy("_h", id_col)
    last = materialize(bucketed.select("stratum", "_bucket", "_h", id_col).join(F.broadcast(edges), ["stratum", "_bucket"])
                       .withColumn("_rank", F.row_number().over(order)).where("_rank = _rest")
                       .select("stratum", F.struct("_h", id_col).alias("_last")), "last-selected")
    return (keyed.join(F.broadcast(last), "stratum", "left")
            .withColumn("selected", F.coalesce(F.struct("_h", id_col) <= F.col("_last"), F.lit(False)))
            .select(*rows.columns, "stratum", "selected"))


def stratified_split(rows: DataFrame, p: float, seed: int, id_col: str = "rating_id",
                     value: str = "rating", hash_bits: int = 10) -> DataFrame:
    """id, stratum, selected: exactly ceil(p·n) rows of each stratum of n
    rows are selected, by smallest seeded hash (ties by id)."""
    return with_selection(rows, p, seed, id_col, value, hash_bits).select(id_col, "stratum", "selected")


def with_balance(rows: DataFrame, candidate: str, train_part: str = "train",
                 holdout_part: str = "holdout") -> DataFrame:
    """``rows`` with part, as in ``balance_holdout``, in place of ``candidate``."""
    train = rows.where(~F.col(candidate)).drop(candidate)
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    films = train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    cands = (rows.where(F.col(candidate)).drop(candidate)
             .transform(split_join, users, "user_id", "left").transform(split_join, films, "movie_id", "left"))
    kept = F.coalesce(F.col("_u"), F.lit(False)) & F.coalesce(F.col("_m"), F.lit(False))
    return train.withColumn("part", F.lit(train_part)).unionByName(
        cands.withColumn("part", F.when(kept, holdout_part).otherwise(train_part)).drop("_u", "_m"))


def balance_holdout(rows: DataFrame, candidate: str, id_col: str = "rating_id",
                    train_part: str = "train", holdout_part: str = "holdout") -> DataFrame:
    """id, part: candidates (boolean column ``candidate``) stay in the
    holdout only when their user and film both occur among non-candidates;
    everything else is train."""
    return with_balance(rows.select(id_col, "user_id", "movie_id", candidate), candidate, train_part, holdout_part).select(id_col, "part")


def with_parts(rows: DataFrame, seed: int, id_col: str = "rating_id",
               holdout_p: float = 0.1, train_p: float = 0.8) -> DataFrame:
    """``rows`` with part, as in ``three_way_split``. The first split is written once, as the
    second reads it several times; rows keep their columns, so nothing is joined by id."""
    def candidates(part: DataFrame, p: float, seed: int, chosen: bool) -> DataFrame:
        found = with_selection(part, p, seed, id_col).withColumn("_cand", F.col("selected") == chosen)
        return found.drop("stratum", "selected")

    first = materialize(with_balance(candidates(rows, holdout_p, seed, True), "_cand", "rest", "holdout"), "split-holdout")
    rest = first.where(F.col("part") == "rest").drop("part")
    second = with_balance(candidates(rest, train_p, _second_seed(seed), False), "_cand", "train", "test")
    return second.unionByName(first.where(F.col("part") == "holdout"))


def three_way_split(rows: DataFrame, seed: int, id_col: str = "rating_id",
                    holdout_p: float = 0.1, train_p: float = 0.8) -> DataFrame:
    """id, part in 'train' / 'test' / 'holdout': a balanced 10 % holdout,
    then a balanced 80/20 split of the rest."""
    base = materialize(rows.select(id_col, "user_id", "movie_id", "rating"), "split-rows")
    return with_parts(base, seed, id_col, holdout_p, train_p).select(id_col, "part")


def _second_seed(seed: int) -> int:
    return int((seed * 1_000_003 + 17) % (2 ** 31 - 1))


def expected_take(n: int, p: float) -> int:
    return math.ceil(n * p)
