"""From the rating log to current ratings, on built rows."""

from reelstats.operators import cleaning


def test_current_ratings_shuffle_the_log_once(spark):
    films = spark.createDataFrame([(k, f"Film {k} (1990)", "Drama") for k in range(5)], "movie_id long, title string, genres string")
    log = spark.range(200).selectExpr("id % 150 AS rating_id", "id % 150 % 7 AS user_id", "id % 150 % 5 AS movie_id", "3.5D AS rating",
                                      "900000000 + id % 150 * 99 AS epoch_s", "timestamp_seconds(0) AS loaded_at")
    current = cleaning.current_ratings(cleaning.clean_rating_log(log, films)[0])
    assert current._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(user_id") == 1
    assert sorted((r["user_id"], r["movie_id"], r["rating_id"], r["n_ratings"]) for r in current.collect()) == sorted(
        (k % 7, k % 5, k, len(range(k % 35, 150, 35))) for k in range(115, 150))
