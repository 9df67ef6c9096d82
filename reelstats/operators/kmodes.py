"""K-modes clustering of categorical objects, as Spark jobs.

Objects are collapsed to their distinct value combinations with a weight
(the number of objects sharing them), so the work grows with the number of
combinations, not with the data. A sweep over many k runs as one job per
iteration: every table carries k as a key.

Distance between an object and a mode is the sum, over attributes where
they differ, of a mismatch cost: 1 (simple matching) or, weighted,
(n_a + n_b)/(n_a·n_b) = 1/n_a + 1/n_b with n the number of objects carrying
each value.

Assignment without pairing every object with every mode: for each subset S
of attributes, the best mode among those that agree with the object on S is
found by an equi-join on the values of S (key = the mode's share of the
mismatch cost outside S). A mode that also agrees outside S is charged too
much there but appears at its true distance under a larger S, so the
minimum over all subsets is the exact nearest mode, ties to the lowest
cluster number.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.stages import materialize

MAX_ITERATIONS = 10


def _subsets(p: int) -> list[tuple[int, ...]]:
    out: list[tuple[int, ...]] = []
    for r in range(p, -1, -1):
        out.extend(combinations(range(p), r))
    return out


def collapse(objects: DataFrame, attrs: list[str]) -> DataFrame:
    """Distinct combinations of ``attrs`` with weight w (object count)."""
    return objects.groupBy(*attrs).agg(F.count(F.lit(1)).alias("w"))


def _value_costs(combos: DataFrame, attrs: list[str], weighted: bool) -> list[DataFrame]:
    """Per attribute: value → mismatch share 1/n (weighted) or 1 / 0."""
    out = []
    for i, a in enumerate(attrs):
        freq = combos.groupBy(a).agg(F.sum("w").alias("_n"))
        out.append(freq.select(F.col(a).alias(f"_v{i}"),
                               (F.lit(1.0) / F.col("_n")).alias(f"_inv{i}")))
    return out


def _with_object_costs(combos: DataFrame, attrs: list[str], costs: list[DataFrame],
                       weighted: bool) -> DataFrame:
    df = combos
    for i, a in enumerate(attrs):
        if weighted:
            df = df.join(F.broadcast(costs[i]).withColumnRenamed(f"_v{i}", a), a, "left")
            df = df.withColumnRenamed(f"_inv{i}", f"_co{i}")
        else:
            df = df.withColumn(f"_co{i}", F.lit(1.0))
    return df


def _with_mode_costs(modes: DataFrame, p: int, costs: list[DataFrame],
                     weighted: bool) -> DataFrame:
    df = modes
    for i in range(p):
        if weighted:
            c = costs[i].withColumnRenamed(f"_v{i}", f"m{i}").withColumnRenamed(f"_inv{i}",
                                                                                f"_cm{i}")
            df = df.join(F.broadcast(c), f"m{i}", "left")
        else:
            df = df.withColumn(f"_cm{i}", F.lit(0.0))
    return df


def assign(objs: DataFrame, modes: DataFrame, attrs: list[str]) -> DataFrame:
    """Nearest mode per (k, object combination).

    objs: k, attrs…, w, _co0… ; modes: k, cluster, m0…, _cm0…
    Returns objs columns + cluster, distance."""
    p = len(attrs)
    best = None
    for s in _subsets(p):
        outside = [i for i in range(p) if i not in s]
        key = sum((F.col(f"_cm{i}") for i in outside), F.lit(0.0))
        per = (modes.groupBy("k", *[F.col(f"m{i}").alias(f"_s{i}") for i in s])
               .agg(F.min(F.struct(key.alias("key"), F.col("cluster").alias("cluster")))
                    .alias("_b")))
        cond = [objs["k"] == per["k"]] + [objs[attrs[i]] == per[f"_s{i}"] for i in s]
        obj_part = sum((F.col(f"_co{i}") for i in outside), F.lit(0.0))
        cand = (objs.join(per, cond, "inner")
                .select(objs["k"], *[objs[a] for a in attrs],
                        F.struct((F.col("_b.key") + obj_part).alias("d"),
                                 F.col("_b.cluster").alias("cluster")).alias("_c")))
        best = cand if best is None else best.unionByName(cand)
    nearest = best.groupBy("k", *attrs).agg(F.min("_c").alias("_c"))
    return (objs.join(nearest, ["k", *attrs])
            .select(*objs.columns, F.col("_c.cluster").alias("cluster"),
                    F.col("_c.d").alias("distance")))


def update(assigned: DataFrame, old_modes: DataFrame, attrs: list[str]) -> DataFrame:
    """Per cluster and attribute, the most frequent value (weighted by w;
    ties to the smallest value). Empty clusters keep their mode."""
    p = len(attrs)
    new = None
    for i, a in enumerate(attrs):
        f = (assigned.groupBy("k", "cluster", a).agg(F.sum("w").alias("_f"))
             .groupBy("k", "cluster")
             .agg(F.min(F.struct((-F.col("_f")).alias("nf"), F.col(a).alias("v")))
                  .alias("_top"))
             .select("k", "cluster", F.col("_top.v").alias(f"m{i}")))
        new = f if new is None else new.join(f, ["k", "cluster"])
    old = old_modes.select("k", "cluster", *[F.col(f"m{i}").alias(f"_old{i}") for i in range(p)])
    merged = old.join(new, ["k", "cluster"], "left")
    return merged.select("k", "cluster", *[F.coalesce(F.col(f"m{i}"), F.col(f"_old{i}"))
                                           .alias(f"m{i}") for i in range(p)])


def initial_modes(combos: DataFrame, attrs: list[str], ks: list[int], seed: int) -> DataFrame:
    """For each k, the k heaviest distinct combinations (ties by a seeded
    hash), numbered 1…k."""
    order = combos.select(*attrs, "w", F.xxhash64(F.lit(int(seed)), *attrs).alias("_h"))
    w = Window.orderBy(F.desc("w"), "_h", *attrs)
    ranked = order.select(*attrs, F.row_number().over(w).alias("_r"))
    k_arr = F.array(*[F.lit(int(k)) for k in ks])
    return (ranked.where(F.col("_r") <= F.lit(max(ks)))
            .select(*attrs, "_r", F.explode(F.filter(k_arr, lambda k: k >= F.col("_r")))
                    .alias("k"))
            .select("k", F.col("_r").cast("int").alias("cluster"),
                    *[F.col(a).alias(f"m{i}") for i, a in enumerate(attrs)]))


def fit(objects: DataFrame, attrs: list[str], ks: list[int], weighted: bool = True,
        seed: int = 1, max_iter: int = MAX_ITERATIONS) -> tuple[DataFrame, DataFrame, dict]:
    """Fit k-modes for every k in ``ks`` at once.

    Returns (assignment per (k, combination) with weight w, modes per
    (k, cluster), iterations used per k). Each iteration's modes are
    checkpointed to the shared checkpoint folder, cutting the lineage."""
    combos = materialize(collapse(objects, attrs))
    p = len(attrs)
    costs = _value_costs(combos, attrs, weighted)
    k_arr = F.array(*[F.lit(int(k)) for k in ks])
    objs = materialize(_with_object_costs(combos, attrs, costs, weighted)
            .withColumn("k", F.explode(k_arr)))
    modes = materialize(initial_modes(combos, attrs, ks, seed))
    iterations = {int(k): max_iter for k in ks}
    previous = None
    for it in range(1, max_iter + 1):
        assigned = materialize(assign(objs, _with_mode_costs(modes, p, costs, weighted), attrs))
        if previous is not None:
            moved = (assigned.alias("a").join(previous.alias("b"), ["k", *attrs])
                     .groupBy("k")
                     .agg(F.count_if(F.col("a.cluster") != F.col("b.cluster")).alias("m"))
                     .collect())
            for row in moved:
                if row["m"] == 0 and iterations[row["k"]] == max_iter:
                    iterations[row["k"]] = max(it - 1, 1)
            if all(v < max_iter for v in iterations.values()):
                previous = assigned
                break
        previous = assigned
        if it == max_iter:
            break
        modes = materialize(update(assigned, modes, attrs))
    return previous, modes, iterations


def sweep_costs(assigned: DataFrame, iterations: dict | None = None) -> DataFrame:
    """k, cost = Σ w·distance, iterations."""
    cost = assigned.groupBy("k").agg(F.sum(F.col("w") * F.col("distance")).alias("cost"))
    if iterations is None:
        return cost.select(F.col("k").cast("int"), "cost")
    it = assigned.sparkSession.createDataFrame(
        [(int(k), int(v)) for k, v in iterations.items()], "k int, iterations int")
    return cost.join(F.broadcast(it), "k").select(F.col("k").cast("int"), "cost", "iterations")


def linear_trend(costs: DataFrame) -> DataFrame:
    """Least-squares line cost ≈ intercept + slope·k over all rows, the
    fitted value and the distance below it per k."""
    fit_row = costs.agg(F.regr_slope("cost", "k").alias("slope"),
                        F.regr_intercept("cost", "k").alias("intercept")).first()
    slope, intercept = fit_row["slope"], fit_row["intercept"]
    fitted = F.lit(intercept) + F.lit(slope) * F.col("k")
    return costs.select(F.col("k").cast("int"), "cost",
                        F.lit(slope).cast("double").alias("slope"),
                        F.lit(intercept).cast("double").alias("intercept"),
                        fitted.alias("fitted"), (fitted - F.col("cost")).alias("below"))


def choose_k(trend: DataFrame) -> DataFrame:
    """The k whose cost lies furthest below the linear trend of the cost
    curve (the elbow), ties to the smaller k; one row with the rule used."""
    best = trend.orderBy(F.desc("below"), "k").limit(1)
    return best.select("k", "cost", "fitted", "below",
                       F.lit("largest distance below the linear cost trend").alias("rule"))
