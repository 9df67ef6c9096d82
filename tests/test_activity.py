"""Running counts and covariances against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import common, features


def test_activity_counts_match_plain_python_and_keep_columns(spark):
    day = 86_400
    rows = spark.range(300).select(F.col("id").alias("rating_id"), (F.col("id") % 7).alias("user_id"), (F.col("id") % 5).alias("movie_id"),
                                   (F.lit(1_100_000_000) + (F.col("id") * 37 % 101) * (day // 3)).alias("epoch_s"), F.lit("x").alias("note"))
    got = features.with_activity(rows).collect()
    assert len(got) == 300
    month = lambda r: np.datetime64(r["epoch_s"], "s").astype("datetime64[M]")
    for r in got:
        user = [x for x in got if x["user_id"] == r["user_id"]]
        film = [x for x in got if x["movie_id"] == r["movie_id"]]
        earlier = lambda same, r=r: sum((x["epoch_s"], x["rating_id"]) < (r["epoch_s"], r["rating_id"]) for x in same)
        assert r["note"] == "x"
        assert (r["user_reviews"], r["movie_reviews"]) == (earlier(user), earlier(film))
        assert r["user_reviews_day"] == sum(x["epoch_s"] // day == r["epoch_s"] // day for x in user)
        assert r["user_reviews_day_accumulated"] == sum(x["epoch_s"] // day < r["epoch_s"] // day for x in user)
        assert r["movie_reviews_year_month"] == sum(month(x) == month(r) for x in film)
        assert r["movie_reviews_day_accumulated"] == sum(month(x) < month(r) for x in film)


def test_activity_of_heavy_films_is_counted_by_month(spark, monkeypatch):
    monkeypatch.setattr(features, "HEAVY_ROWS", 50)  # films have 60 rows each, users 43
    test_activity_counts_match_plain_python_and_keep_columns(spark)


def test_activity_deals_rows_once_by_user_and_once_by_film(spark):
    """No table of days is made and joined, and large inputs are dealt over more tasks."""
    rows = spark.range(300).selectExpr("id AS rating_id", "id % 7 AS user_id", "id % 5 AS movie_id", "900000000 + id * 9999 AS epoch_s")
    plan = features.with_activity(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert common.deal(rows, 20 * common.ROWS_A_TASK, "user_id").rdd.getNumPartitions() == 20
