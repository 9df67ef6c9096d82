"""Centring and scaling fitted on one set of rows and applied to others,
always matched by column name; plus the unpenalised mean effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.common import split_join

MODEL_COLUMNS = ("rating", "year")


def scale_fit(rows: DataFrame, columns=MODEL_COLUMNS) -> DataFrame:
    """column_name, mean, sd (sample; null when zero or undefined)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_samp(v).alias(f"{c}__s")]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__m`, `{c}__s`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {parts}) as (column_name, mean, sd)")
    return long.select("column_name", "mean",
                       F.when(F.col("sd") > 0, F.col("sd")).alias("sd"))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float | None]]:
    """The fitted scaler as {column: (mean, sd)} – one row per column."""
    return {r["column_name"]: (r["mean"], r["sd"]) for r in scaler.collect()}


def scaled(c: str, values: dict) -> F.Column:
    mean, sd = values[c]
    if sd is None or mean is None:
        return F.col(c).cast("double")
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)


def unscaled(col, c: str, values: dict) -> F.Column:
    mean, sd = values[c]
    if sd is None or mean is None:
        return col
    return col * F.lit(sd) + F.lit(mean)


def scale_apply(rows: DataFrame, scaler: DataFrame, id_col: str = "rating_id") -> DataFrame:
    values = scaler_values(scaler)
    return rows.select(id_col, scaled("rating", values).alias("rating_scaled"),
                       scaled("year", values).alias("year_scaled")).withColumn(
        "rating_back", unscaled(F.col("rating_scaled"), "rating", values))


def user_mean_effects(rated: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Per user: n, mean deviation from the overall mean, and the ridge
    version Σ(rating − mu)/(n + λ)."""
    mu = float(rated.agg(F.avg("rating")).first()[0])
    d = F.col("rating") - F.lit(mu)
    return rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("b_user"),
        (F.sum(d) / (F.count(F.lit(1)) + F.lit(penalty))).alias("b_user_ridge"))


def film_mean_effects(rated: DataFrame, users: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Per film: the mean and ridge effect of rating − mu − b_user."""
    mu = float(rated.agg(F.avg("rating")).first()[0])
    e = F.col("rating") - F.lit(mu) - F.col("b_user")
    return split_join(rated, users.select("user_id", "b_user"), "user_id").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("b_film"),
        (F.sum(e) / (F.count(F.lit(1)) + F.lit(penalty))).alias("b_film_ridge"))
