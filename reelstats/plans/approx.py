"""Approximate summaries as query functions: distinct raters per film,
rating quartiles per film and the most rated films per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_date
from reelstats.operators import sketches
from reelstats.plans.base import Inputs


def approx_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per film over the clean rating log (within a
    few percent; exact for films with few raters)."""
    inp = Inputs(spark, data_dir)
    return sketches.distinct_raters(inp.clean_log, "movie_id", "user_id")


def approx_film_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating quartiles and median per film over the rated rows, from a
    quantile summary with rank error at most 0.1 % of the film's rows."""
    inp = Inputs(spark, data_dir)
    return sketches.film_quantiles(inp.rated, "movie_id", "rating")


def approx_top_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated films per UTC year of the rated rows.

    The (year, film) count table has at most years × catalog rows and is
    built with a partial aggregation, so its counts are exact at the cost a
    sketch would have; the per-year pick is split over hash buckets."""
    inp = Inputs(spark, data_dir)
    year = F.year(utc_date(F.unix_seconds("ts"))).alias("year")
    counts = (inp.rated.select(year, "movie_id")
              .groupBy("year", "movie_id").agg(F.count(F.lit(1)).alias("n_approx")))
    top = sketches.top_per_group(counts, "year", "movie_id", "n_approx", k=k)
    return top.select(F.col("year").cast("int"), "rank", "movie_id", "n_approx")
