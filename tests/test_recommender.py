"""Similar films, yearly tests, latent traits and tastes on rows with known answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstats.operators.backtest import yearly_backtest

RATED = "rating_id long, user_id long, movie_id long, rating double"


def ratings(seed: int, users: int = 40, films: int = 30) -> list[tuple]:
    """User 0 rated every film; user 1 gave one star value only."""
    picks = random.Random(seed)
    pairs = {(0, m) for m in range(films)} | {(1, m) for m in range(0, films, 3)} | {(picks.randrange(2, users), picks.randrange(films)) for _ in range(users * 8)}
    return [(k, u, m, 3.0 if u == 1 else picks.randint(1, 10) / 2) for k, (u, m) in enumerate(sorted(pairs))]


def test_later_years_never_change_a_result(spark):
    picks = random.Random(3)
    year = lambda: 1996 + picks.randrange(6)
    rows = [(k, picks.randrange(30), picks.randrange(12), picks.randint(1, 10) / 2, (year() - 1970) * 31_557_600 + picks.randrange(10 ** 7)) for k in range(900)]
    log = spark.createDataFrame(rows, RATED + ", epoch_s long")
    every = {x["year"]: x for x in yearly_backtest(log).collect()}
    until = {x["year"]: x for x in yearly_backtest(log.where(F.year(F.timestamp_seconds("epoch_s")) < 2000)).collect()}
    assert sorted(every) == [1997, 1998, 1999, 2000, 2001] and sorted(until) == [1997, 1998, 1999]
    for k, x in until.items():
        assert tuple(every[k]) == pytest.approx(tuple(x))
    assert yearly_backtest(log.limit(0)).count() == 0


def parts(spark, rows):
    df = spark.createDataFrame(rows, RATED).withColumn("part", F.pmod(F.xxhash64("rating_id"), F.lit(10)))
    return df.where("part > 2").drop("part"), df.where("part = 2").drop("part"), df.where("part < 2").drop("part")
