"""The effects model, splits and k-modes against plain Python on built rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import features, kmodes, split
from reelstats.plans.modeling import ModelData
from reelstats.sources.stages import StageStore


@pytest.fixture(scope="module")
def frames(spark):
    rng = np.random.default_rng(9)
    def rows(n):
        return [(int(u), int(c), int(m), float(x), float(u / 5 + m / 9 + x * u / 7 + e)) for u, c, m, x, e in zip(
            rng.integers(0, 6, n), rng.integers(0, 3, n), rng.integers(0, 9, n), rng.normal(0, 1, n), rng.normal(0, .3, n),
            strict=True)]
    schema = "user_id long, genre_cluster int, movie_id long, x double, y double"
    train, test = rows(300), [*rows(80), (99, 1, 99, 0.5, 1.0)]  # the last one has an unknown user and film
    return train, test, spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)


def test_clean_rows_take_their_counts_from_the_feature_rows(spark, tmp_path):
    films = spark.createDataFrame([(k, f"Film {k} (199{k})", "Drama|Comedy" if k % 2 else "Action") for k in range(6)],
                                  "movie_id long, title string, genres string")
    rated = spark.range(240).selectExpr("id AS rating_id", "id % 12 AS user_id", "id % 6 AS movie_id", "double(1 + id % 5) AS rating",
                                        "timestamp_seconds(900000000 + id * 30000) AS ts").join(films, "movie_id")
    data = ModelData(spark, rated=rated, films=films, k=2, store=StageStore(spark, str(tmp_path / "model")))
    want = features.clean_rows(rated, films)
    assert data.clean_rows().select(want.columns).exceptAll(want).count() == 0 and data.clean_rows().count() == 240
    assert not data.store.names("activity")


def test_stratified_split_takes_exact_shares(spark):
    rows = spark.range(1000).selectExpr("id AS rating_id", "double(1 + id % 5) AS rating")
    found = split.stratified_split(rows, 0.13, seed=4)
    assert found.count() == 1000
    for r in found.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("selected").alias("k")).collect():
        assert r["k"] == math.ceil(round(r["n"] * 0.13, 9))
    again = split.stratified_split(rows.repartition(7), 0.13, seed=4)
    assert found.exceptAll(again).count() == 0


def test_holdout_keeps_known_users_and_films_only(spark):
    rows = spark.createDataFrame([(1, 1, 1, False), (2, 2, 2, False), (3, 1, 2, True), (4, 1, 9, True), (5, 9, 1, True)],
                                 "rating_id long, user_id long, movie_id long, chosen boolean")
    got = {r["rating_id"]: r["part"] for r in split.balance_holdout(rows, "chosen").collect()}
    assert got == {1: "train", 2: "train", 3: "holdout", 4: "train", 5: "train"}


def test_three_parts_hold_each_row_once(spark):
    rows = spark.range(2000).selectExpr("id AS rating_id", "id % 37 AS user_id", "id % 11 AS movie_id", "double(1 + id % 5) AS rating")
    got = split.three_way_split(rows, seed=2)
    parts = {r["part"]: r["count"] for r in got.groupBy("part").count().collect()}
    assert got.select("rating_id").distinct().count() == got.count() == 2000
    assert parts == {"holdout": 200, "train": 1440, "test": 360}


def test_splits_leave_rows_where_they_are(spark):
    """Choosing rows compares each with the last chosen one; none is sorted or joined by id."""
    rows = spark.range(3000).selectExpr("id AS rating_id", "id % 37 AS user_id", "id % 11 AS movie_id", "double(1 + id % 5) AS rating", "'x' AS note")
    plan = split.stratified_split(rows, 0.3, seed=4)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan
    assert split.with_parts(rows, seed=2).drop("part").exceptAll(rows).count() == 0


def test_kmodes_finds_separate_groups(spark):
    rows = [("a", "b", "c")] * 20 + [("a", "b", "x")] * 3 + [("p", "q", "r")] * 15 + [("p", "y", "r")] * 2
    assigned, modes, _ = kmodes.fit(spark.createDataFrame(rows, "g1 string, g2 string, g3 string"), ["g1", "g2", "g3"], [1, 2], weighted=False)
    two = {(r["g1"], r["g2"], r["g3"]): r["cluster"] for r in assigned.where("k = 2").collect()}
    assert two["a", "b", "c"] == two["a", "b", "x"] != two["p", "q", "r"] == two["p", "y", "r"]
    assert {(r["m0"], r["m1"], r["m2"]) for r in modes.where("k = 2").collect()} == {("a", "b", "c"), ("p", "q", "r")}
    # One mode (a, b, c): 3 differ in one value, 17 in all three. Two modes: 3 + 2 differ in one.
    assert {r["k"]: r["cost"] for r in kmodes.sweep_costs(assigned).collect()} == {1: 54.0, 2: 5.0}
