"""Approximate summaries against brute-force answers on built rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from reelstats.operators import sketches


def test_distinct_raters_exact_when_small_close_when_large(spark):
    rng = np.random.default_rng(3)
    rows = [(1, u) for u in range(150)] + [(1, 7)] * 50           # small film with repeats
    rows += [(2, int(u)) for u in rng.integers(0, 40_000, 30_000)]  # large film
    rows += [(3, 5)]                                               # a single rater
    df = spark.createDataFrame(rows, "movie_id bigint, user_id bigint")
    got = {r.movie_id: r.n_users_approx for r in sketches.distinct_raters(df).collect()}
    exact = pd.DataFrame(rows, columns=["m", "u"]).groupby("m").u.nunique().to_dict()
    assert got[1] == exact[1] and got[3] == exact[3]
    assert abs(got[2] - exact[2]) <= 0.05 * exact[2]


def test_film_quantiles_rank_error(spark):
    rng = np.random.default_rng(5)
    values = {1: rng.choice(np.arange(1, 11) / 2, 2000), 2: np.array([3.0]),
              3: np.array([1.0, 5.0])}
    rows = [(m, float(v)) for m, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "movie_id bigint, rating double")
    for r in sketches.film_quantiles(df).collect():
        v = np.sort(values[r.movie_id])
        n = len(v)
        assert r.n == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            ranks = np.nonzero(v == getattr(r, name))[0] + 1
            assert len(ranks) and np.abs(ranks - p * n).min() <= 0.01 * n + 1


def test_top_per_group_matches_sort(spark):
    rng = np.random.default_rng(9)
    rows = [(int(y), int(m), int(c)) for y in (2000, 2001) for m in range(300)
            for c in [rng.integers(0, 40)]]
    rows += [(2002, 1, 5), (2002, 2, 5), (2002, 3, 1)]              # fewer than k, ties
    df = spark.createDataFrame(rows, "year int, movie_id bigint, n bigint")
    got = (sketches.top_per_group(df, "year", "movie_id", "n", k=10, buckets=8)
           .toPandas().sort_values(["year", "rank"]).reset_index(drop=True))
    p = pd.DataFrame(rows, columns=["year", "movie_id", "n"])
    want = (p.sort_values(["year", "n", "movie_id"], ascending=[True, False, True])
            .groupby("year").head(10).reset_index(drop=True))
    want["rank"] = want.groupby("year").cumcount() + 1
    pd.testing.assert_frame_equal(got[["year", "rank", "movie_id", "n"]],
                                  want[["year", "rank", "movie_id", "n"]], check_dtype=False)
