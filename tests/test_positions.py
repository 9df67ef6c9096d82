"""Bucketed running positions equal a plain row_number over each key."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelstats.operators.common import running_position


def test_running_position_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    # One hot key holds most rows; the other keys are small, one has a single row.
    keys = np.concatenate([np.zeros(2000, int), rng.integers(1, 20, 500), [99]])
    times = rng.integers(0, 50, keys.size)
    rows = [(i, int(k), int(t)) for i, (k, t) in enumerate(zip(keys, times))]
    df = spark.createDataFrame(rows, "id bigint, k int, t int")
    got = running_position(df, "k", ["t", "id"], F.floor(F.col("t") / 7), "_pos")
    assert "_pos" in got.columns
    got = {r.id: r._pos for r in got.collect()}
    want = {}
    for k in set(keys.tolist()):
        members = sorted((t, i) for i, kk, t in rows if kk == k)
        want.update({i: p for p, (_, i) in enumerate(members)})
    assert got == want
