"""Yearly tests of the user and film effects, each on what was known before the year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_date
from reelstats.operators.common import split_join
from reelstats.sources.stages import materialize


def _of_year(effects: str) -> Column:
    """This year's value of a map by year; null if the key had no history."""
    return F.element_at(effects, F.col("year"))


def _effects(residuals: DataFrame, key: str, name: str, penalty: float) -> DataFrame:
    """(key, name): penalised mean residuals as a map by year, from (key, year, e)."""
    by_year = residuals.groupBy(key, "year").agg((F.sum("e") / (F.count(F.lit(1)) + penalty)).alias("effect"))
    return by_year.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("year", "effect"))).alias(name))


def yearly_backtest(clean: DataFrame, penalty: float = 5.0) -> DataFrame:
    """(year, n_history, n_test, rmse, rmse_mean, n_new_users, n_new_films) for each year
    with ratings in and before it.

    A user's last rating of a film in a year is that year's test row. It then counts as
    history for each later year up to the next one in which the pair is rated again. So
    one table of ratings with the years they count for serves all years together, and
    rows of later years cannot reach a year's result."""
    year = F.year(utc_date(F.col("epoch_s"))).alias("year")
    rows = clean.groupBy("user_id", "movie_id", year).agg(F.max(F.struct("epoch_s", "rating_id", "rating")).alias("last"))
    again = F.lead("year").over(Window.partitionBy("user_id", "movie_id").orderBy("year"))
    rows = materialize(rows.select("user_id", "movie_id", "year", F.col("last.rating").alias("rating"), again.alias("again")), "yearly-ratings")
    end = rows.agg(F.max("year")).first()[0] or 0
    until = F.coalesce("again", F.lit(end))
    known = rows.where(F.col("year") < until).withColumn("years", F.sequence(F.col("year") + 1, until)).drop("year", "again")
    history = known.select(F.explode("years").alias("year"), "rating").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_history"), F.avg("rating").alias("mean"))
    # One entry a year.
    means = {x["year"]: x["mean"] for x in history.collect()}
    sizes = F.broadcast(history)
    mean = (F.create_map(*[F.lit(y) for x in means.items() for y in x]) if means else F.create_map(F.lit(0), F.lit(0.0)))[F.col("year")]
    users = materialize(_effects(known.select("user_id", F.explode("years").alias("year"), "rating").withColumn("e", F.col("rating") - mean),
                                 "user_id", "of_user", penalty), "user-effects")
    rest = (split_join(known, users, "user_id").select("movie_id", "rating", "of_user", F.explode("years").alias("year"))
            .withColumn("e", F.col("rating") - mean - _of_year("of_user")))
    films = materialize(_effects(rest, "movie_id", "of_film", penalty), "film-effects")
    tested = split_join(split_join(rows.join(sizes, "year"), users, "user_id", "left"), films, "movie_id", "left")
    error = F.col("mean") - F.col("rating")
    full = error + F.coalesce(_of_year("of_user"), F.lit(0.0)) + F.coalesce(_of_year("of_film"), F.lit(0.0))
    return tested.groupBy("year").agg(
        F.max("n_history").alias("n_history"), F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(full * full)).alias("rmse"),
        F.sqrt(F.avg(error * error)).alias("rmse_mean"), F.count_if(_of_year("of_user").isNull()).alias("n_new_users"),
        F.count_if(_of_year("of_film").isNull()).alias("n_new_films"))
