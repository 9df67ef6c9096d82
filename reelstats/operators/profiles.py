"""Table profiles and log diagnostics: column types and distinct counts,
null counts, cell sparsity, heavy accounts and load latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import DAY_S
from reelstats.functions.feeds import EPOCH_FROM, EPOCH_UNTIL
from reelstats.operators.cleaning import distinct_records
from reelstats.operators.common import quantiles_from_counts, rank_by_count


def _long_stats(df: DataFrame, per_column: dict[str, list], names: list[str]) -> DataFrame:
    """One wide aggregation, then one row per column via ``stack``."""
    aggs = []
    for c in df.columns:
        for j, expr in enumerate(per_column[c]):
            aggs.append(expr.alias(f"{c}__{j}"))
    wide = df.agg(*aggs)
    k = len(names)
    parts = ", ".join(
        [f"'{c}', " + ", ".join(f"`{c}__{j}`" for j in range(k)) for c in df.columns])
    return wide.selectExpr(f"stack({len(df.columns)}, {parts}) as (column_name, {', '.join(names)})")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, distinct non-null values, nulls, rows."""
    types = dict(df.dtypes)
    per = {c: [F.count_distinct(F.col(c)), F.count_if(F.col(c).isNull()), F.count(F.lit(1))]
           for c in df.columns}
    long = _long_stats(df, per, ["n_distinct", "n_null", "n_rows"])
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return long.select("column_name", type_map[F.col("column_name")].alias("data_type"),
                       F.col("n_distinct").cast("bigint"), F.col("n_null").cast("bigint"),
                       F.col("n_rows").cast("bigint"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls and rows, over all rows as stored."""
    per = {c: [F.count_if(F.col(c).isNull()), F.count(F.lit(1))] for c in df.columns}
    long = _long_stats(df, per, ["n_null", "n_rows"])
    return long.select("column_name", F.col("n_null").cast("bigint"),
                       F.col("n_rows").cast("bigint"))


def interaction_sparsity(clean: DataFrame) -> DataFrame:
    """Ratings per (user, film) cell: cells with each count c, their share,
    and the fill density of the user × film matrix."""
    cells = clean.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    by_c = cells.groupBy("c").agg(F.count(F.lit(1)).alias("cells"))
    dims = clean.agg(F.count_distinct("user_id"), F.count_distinct("movie_id")).first()
    filled = cells.count()
    area = float(dims[0]) * float(dims[1])
    return by_c.select(F.col("c").cast("bigint"), F.col("cells").cast("bigint"),
                       (F.col("cells") / F.lit(float(filled))).alias("share"),
                       F.lit(filled / area if area else None).cast("double").alias("density"))


def guest_account_profile(clean: DataFrame) -> DataFrame:
    """Per user: rows, distinct films, repeats, share of all rows, first and
    last rating time, rank by rows (ties by user_id)."""
    per_pair = clean.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("epoch_s").alias("_first"),
        F.max("epoch_s").alias("_last"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_films"),
        F.min("_first").alias("first_epoch_s"), F.max("_last").alias("last_epoch_s"))
    total = float(clean.count())
    ranked = rank_by_count(per_user, "n", "user_id", "rank")
    return ranked.select(
        "user_id", F.col("n").cast("bigint"), F.col("n_films").cast("bigint"),
        (F.col("n") - F.col("n_films")).cast("bigint").alias("n_repeat"),
        (F.col("n") / F.lit(total)).alias("share"),
        "first_epoch_s", "last_epoch_s", "rank")


def load_latency_profile(ratings: DataFrame) -> DataFrame:
    """Per UTC (year, month) of load time: records, records later than a
    day, largest and median delay in seconds."""
    recs = (distinct_records(ratings.select("rating_id", "epoch_s", "loaded_at"))
            .where((F.col("epoch_s") >= EPOCH_FROM) & (F.col("epoch_s") < EPOCH_UNTIL)))
    load_s = F.unix_seconds("loaded_at")
    load_day = F.date_from_unix_date(F.floor(load_s / DAY_S).cast("int"))
    d = recs.select(F.year(load_day).cast("int").alias("year"),
                    F.month(load_day).cast("int").alias("month"),
                    (load_s - F.col("epoch_s")).alias("delay_s"))
    main = d.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay_s") > DAY_S).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"))
    med = quantiles_from_counts(d, ["year", "month"], "delay_s", {"median_delay_s": 0.5})
    return (main.join(med.drop("n"), ["year", "month"])
            .select("year", "month", F.col("n").cast("bigint"), F.col("n_late").cast("bigint"),
                    F.col("max_delay_s").cast("bigint"), "median_delay_s"))
