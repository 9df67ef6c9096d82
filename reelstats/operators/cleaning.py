"""From the raw rating log to the rated rows every later job reads.

clean_rating_log  – one row per valid rating_id (copies collapsed), and a
                    quarantine of invalid records with the first failed rule
current_ratings   – latest valid rating per (user, film)
rated_rows        – current ratings with the film's title and genres
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.feeds import valid_epoch, valid_rating
from reelstats.operators.common import broadcast_if_small, deal

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "epoch_s", "loaded_at"]


def distinct_records(ratings: DataFrame, *together: str) -> DataFrame:
    """One row per rating_id. Copies share every value, so any row of a
    rating_id is the record. Rows that are dealt by the columns ``together``
    already are collapsed where they are."""
    rest = [c for c in ratings.columns if c not in ("rating_id", *together)]
    return (ratings.groupBy("rating_id", *together)
            .agg(*[F.first(c, ignorenulls=False).alias(c) for c in rest])
            .select(*ratings.columns))


def _with_reason(records: DataFrame, films: DataFrame) -> DataFrame:
    known = broadcast_if_small(films.select("movie_id").distinct()
                               .withColumn("_known", F.lit(True)))
    flagged = records.join(known, "movie_id", "left")
    reason = (F.when(~valid_rating(F.col("rating")), "rating")
              .when(~valid_epoch(F.col("epoch_s")), "epoch")
              .when(F.col("_known").isNull(), "film"))
    return flagged.withColumn("reason", reason).drop("_known")


def clean_rating_log(ratings: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (clean, quarantine).

    clean: one row per valid rating_id with the log's columns unchanged.
    quarantine: one row per invalid rating_id with ``reason`` in 'rating'
    (null or off the half-star grid), 'epoch' (outside 1995 … 2009),
    'film' (not in the catalog) – the first failing rule.

    The log is shuffled once, by user and film, which also serves
    ``current_ratings``.
    """
    pairs = ("user_id", "movie_id")
    checked = _with_reason(distinct_records(deal(ratings, ratings.count(), *pairs), *pairs), films)
    clean = checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*RATING_COLUMNS, "reason")
    return clean, quarantine


def current_ratings(clean: DataFrame) -> DataFrame:
    """Latest rating per (user_id, movie_id): largest epoch_s, ties to the
    largest rating_id; n_ratings = valid rating_ids of the pair.

    max(struct) is an ordinary partial aggregate, so a pair rated thousands
    of times (the shared guest account) is reduced on the map side."""
    latest = F.max(F.struct("epoch_s", "rating_id", "rating")).alias("_latest")
    return (clean.groupBy("user_id", "movie_id")
            .agg(latest, F.count(F.lit(1)).alias("n_ratings"))
            .select(F.col("_latest.rating_id").alias("rating_id"), "user_id", "movie_id",
                    F.col("_latest.rating").alias("rating"),
                    F.col("_latest.epoch_s").alias("epoch_s"), "n_ratings"))


def rated_rows(current: DataFrame, films: DataFrame, id_col: str = "rating_id") -> DataFrame:
    """Current ratings with the film's title and genres; ts = epoch_s as a
    UTC instant. Every film of a cleaned rating is in the catalog."""
    catalog = broadcast_if_small(films.select("movie_id", "title", "genres"))
    return (current.join(catalog, "movie_id", "inner")
            .select(id_col, "user_id", "movie_id", "rating",
                    F.timestamp_seconds("epoch_s").alias("ts"), "title", "genres"))


def rated_rows_from_log(ratings: DataFrame, films: DataFrame) -> DataFrame:
    clean, _ = clean_rating_log(ratings, films)
    return rated_rows(current_ratings(clean), films)
