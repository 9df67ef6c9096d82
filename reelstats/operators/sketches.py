"""Approximate per-group counts and quantiles with bounded error.

distinct_raters   – HyperLogLog++ estimate of distinct users per film, made
                    exact for films with few raters
film_quantiles    – rating quartiles per film from a mergeable quantile summary
top_per_group     – the k largest counts per group without one task holding
                    every candidate of a group

All three are partial aggregations: each map task folds its rows into one
small sketch (or count) per group, so a film or year that holds a third of
all rows costs one sketch per task, never a shuffle of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.common import as_list, broadcast_if_small

# Relative standard deviation asked of HyperLogLog++: 2^13 registers, about
# 1.15 % in practice, so a 5 % error is more than four deviations away.
HLL_RSD = 0.015

# Below this estimate a film's distinct raters are counted exactly. At 200
# the estimate is within a few units, so every film with fewer than 100
# raters falls under it.
EXACT_BELOW = 200

# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000

# Number of hash buckets a group's candidates are split into before the
# final top-k pick.
TOP_K_BUCKETS = 64


def distinct_raters(rows: DataFrame, group: str = "movie_id", item: str = "user_id",
                    rsd: float = HLL_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """``group`` and ``n_users_approx``, the number of distinct ``item`` values.

    The estimate is HyperLogLog++ (``approx_count_distinct``). Groups whose
    estimate is under ``exact_below`` are then counted exactly from their
    distinct (group, item) pairs: only the rows of those small groups are
    kept (a size-checked broadcast semi-join on the group list) before the
    pairs are shuffled, so the exact pass moves little data."""
    est = (rows.groupBy(group)
           .agg(F.approx_count_distinct(item, rsd).alias("_est")))
    small = broadcast_if_small(est.where(F.col("_est") < exact_below).select(group))
    exact = (rows.select(group, item).join(small, group, "left_semi")
             .distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, F.coalesce("_exact", "_est").cast("bigint").alias("n_users_approx")))


def film_quantiles(rows: DataFrame, group: str = "movie_id", value: str = "rating",
                   probs: dict[str, float] | None = None,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``group``, exact ``n`` and one approximate quantile per entry of
    ``probs``; each quantile is a value of the group's rows whose rank is
    within n / accuracy of p·n."""
    probs = probs or {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    names = list(probs)
    qs = F.percentile_approx(value, [float(probs[k]) for k in names], accuracy)
    out = (rows.where(F.col(value).isNotNull())
           .groupBy(group).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")))
    return out.select(group, "n", *[F.col("_q")[i].cast("double").alias(k)
                                    for i, k in enumerate(names)])


def top_per_group(counts: DataFrame, group: str | Sequence[str], item: str, count: str,
                  k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` items with the largest ``count`` per ``group``, ranked 1 … k
    (ties to the smaller item). ``counts`` holds one row per (group, item).

    A window over a whole group would sort every item of the group in one
    task. Items are first hashed into ``buckets`` sub-groups and the top k of
    each is kept; the final pick then sorts at most ``buckets · k`` rows per
    group."""
    keys = as_list(group)
    order = [F.col(count).desc(), F.col(item).asc()]
    sub = counts.withColumn("_b", F.pmod(F.xxhash64(item), F.lit(buckets)))
    w_sub = Window.partitionBy(*keys, "_b").orderBy(*order)
    candidates = (sub.withColumn("_r", F.row_number().over(w_sub))
                  .where(F.col("_r") <= k).drop("_r", "_b"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))
