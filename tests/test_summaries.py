"""Outputs of summaries, scalers and feature choices against plain Python."""

import math
import statistics

import numpy as np
import pytest

from reelstats.operators import features, kmodes, scaling

RATINGS = [(1, 1, 10, 4.0), (2, 1, 11, 3.0), (3, 2, 10, 5.0), (4, 2, 12, 2.0), (5, 3, 10, 3.5), (6, 3, 12, 1.0), (7, 3, 11, 4.5)]


@pytest.fixture(scope="module")
def rated(spark):
    return spark.createDataFrame(RATINGS, "rating_id long, user_id long, movie_id long, rating double")


def _means(place):
    keys = sorted({x[place] for x in RATINGS})
    return [statistics.mean(x[3] for x in RATINGS if x[place] == k) for k in keys]


def test_scaler_there_and_back(spark):
    rows = spark.createDataFrame([(k, r, 2000) for k, _, _, r in RATINGS], "rating_id long, rating double, year int")
    scaler = scaling.scale_fit(rows)
    values = [x[3] for x in RATINGS]
    assert scaling.scaler_values(scaler) == {"rating": (pytest.approx(statistics.mean(values)), pytest.approx(statistics.stdev(values))), "year": (2000.0, None)}
    for x in scaling.scale_apply(rows, scaler).collect():
        value = values[x["rating_id"] - 1]
        assert x["rating_scaled"] == pytest.approx((value - statistics.mean(values)) / statistics.stdev(values))
        assert x["rating_back"] == pytest.approx(value) and x["year_scaled"] == 2000


def test_cluster_count_at_the_elbow(spark):
    costs = {2: 100.0, 3: 40.0, 4: 35.0, 5: 30.0, 6: 26.0}
    trend = kmodes.linear_trend(spark.createDataFrame(list(costs.items()), "k int, cost double"))
    slope, start = np.polyfit(list(costs), list(costs.values()), 1)
    for x in trend.collect():
        assert (x["slope"], x["fitted"]) == (pytest.approx(slope), pytest.approx(start + slope * x["k"]))
        assert x["below"] == pytest.approx(x["fitted"] - costs[x["k"]])
    assert kmodes.choose_k(trend).first()["k"] == 3


def test_title_words_wide(spark):
    films = spark.createDataFrame([(1, "Big Blue Sea (1999)", "Drama"), (2, "Up (2009)", "Drama")], "movie_id long, title string, genres string")
    found = {x["movie_id"]: tuple(x)[1:] for x in features.title_words_wide(films).collect()}
    assert len(found[1]) == 3 and [x.lower() for x in found[1]] == ["big", "blue", "sea"]
    assert found[2][0].lower() == "up" and found[2][1:] == ("None", "None")
