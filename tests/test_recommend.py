"""Recommendations against a ranking of all films for every user."""

from __future__ import annotations

import random

import pytest

from reelstats.operators.common import _dealt_join


def test_heavy_keys_are_dealt_over_tasks(spark):
    """One key with a third of the rows; keys without a match, and null keys."""
    rows = spark.range(30000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 1000 = 1 THEN NULL ELSE id % 900 + 10 END AS key")
    table = spark.range(800).selectExpr("id AS key", "id * 2 AS value")
    for how in ("inner", "left"):
        dealt = _dealt_join(rows, table, "key", how)
        plain = rows.join(table, "key", how)
        assert dealt.exceptAll(plain).isEmpty() and plain.exceptAll(dealt).isEmpty()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        sizes = sorted(len(x) for x in _dealt_join(rows, table, "key", "left").select("id").rdd.glom().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sizes[-1] <= 3 * sizes[4]
