"""Streaming jobs give the batch results after the whole stream, also when
files land in two rounds and the job is restarted from its checkpoint."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.functions.calendar import utc_date
from reelstats.operators import cleaning
from reelstats.sources.tables import FILMS_SCHEMA, LINES_SCHEMA, RATINGS_SCHEMA
from reelstats.streaming import jobs

DAY = 86400
T0 = 1_000_000_000  # 2001-09-09, inside the valid range


def _ts(seconds):
    return pd.Timestamp(seconds, unit="s").to_pydatetime()


# Made-up log rows. First round: re-ratings, a copy, invalid rows.
FIRST = [
    (1, 10, 1, 4.0, T0, T0 + 5),
    (2, 10, 1, 3.0, T0 + DAY, T0 + DAY + 5),        # newer rating of the pair
    (3, 11, 1, 5.0, T0, T0 + 9),
    (3, 11, 1, 5.0, T0, T0 + 9),                     # copy in the same round
    (4, 11, 2, 3.3, T0, T0 + 9),                     # off the half-star grid
    (5, 12, 9, 4.0, T0, T0 + 9),                     # film not in the catalog
    (6, 12, 2, 2.0, 5, T0 + 9),                      # time out of range
    (7, 12, 2, 2.5, T0 + 3 * DAY, T0 + 3 * DAY + 1),
]
# Second round: a copy of a first-round record, a late older record that must
# not replace the current one, an equal-time tie won by the larger id, and a
# record of a new day for a known user.
SECOND = [
    (3, 11, 1, 5.0, T0, T0 + 9),
    (8, 10, 1, 1.0, T0 - DAY, T0 + 400 * DAY),
    (9, 12, 2, 4.5, T0 + 3 * DAY, T0 + 5 * DAY),
    (10, 10, 2, 3.5, T0 + 7 * DAY, T0 + 8 * DAY),
]
FILMS = [(1, "Alpha (2000)", "Drama"), (2, "Beta (1999)", "Comedy|Drama")]


def _log(spark, rows):
    data = [(a, b, c, d, e, _ts(f)) for a, b, c, d, e, f in rows]
    return spark.createDataFrame(data, RATINGS_SCHEMA)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def _assert_same(got, want, keys):
    g = _rows(got, keys)
    w = _rows(want.select(*got.columns), keys)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_log_streams_match_batch_after_restart(spark):
    films = spark.createDataFrame(FILMS, FILMS_SCHEMA)
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for rounds in ([FIRST], [FIRST, SECOND]):
        if len(rounds) == 1:
            _land(_log(spark, FIRST), source)
        else:
            _land(_log(spark, SECOND), source)
        every = _log(spark, [r for rows in rounds for r in rows])
        clean, _ = cleaning.clean_rating_log(every, films)

        current = jobs.current_ratings_stream(spark, source, films, f"{out}/current")
        _assert_same(current, cleaning.current_ratings(clean), ["user_id", "movie_id"])

        daily = jobs.user_daily_counts_stream(spark, source, films, f"{out}/daily")
        want = (clean.groupBy("user_id", utc_date(F.col("epoch_s")).alias("date"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))
        _assert_same(daily, want, ["user_id", "date"])

        stats = jobs.film_rating_stats_stream(spark, source, films, f"{out}/films")
        want = (clean.groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
                     F.countDistinct("user_id").alias("n_users"),
                     F.max("epoch_s").alias("last_epoch_s")))
        _assert_same(stats, want, ["movie_id"])

    kept = {(r.user_id, r.movie_id): r.rating_id for r in current.collect()}
    assert kept[(10, 1)] == 2      # the late older record 8 did not replace it
    assert kept[(12, 2)] == 9      # equal time: larger rating id


def test_keyed_table_is_the_same_before_and_after_merging(spark):
    schema = "k long, v string"
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c"), (1, None)], [], [(2, "e"), (4, "e")]]
    tables = {every: jobs.KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-", dir="/tmp"), StructType.fromDDL(schema), ["k"], every)
              for every in (2, 100)}
    want = {}
    assert tables[2].read().count() == 0
    for batch_id, rows in enumerate(batches):
        want |= dict(rows)
        for table in tables.values():
            for _ in range(2):  # a batch that is replayed after a stop
                table.append(spark.createDataFrame(rows, schema), batch_id)
            assert dict(map(tuple, table.read().collect())) == want
    assert sorted(tables[2]._merged.names("through=")) == ["through=000000000001", "through=000000000003"]
    assert len(tables[2].read().inputFiles()) < len(tables[100].read().inputFiles())


# Made-up feed lines, good and malformed.
LINES = [
    (1, "10::1::4.0::1000000000"), (2, "10::1::4.5"), (3, ""), (4, "x::1::4.0::1000000000"),
    (5, "11::2::3.7::1000000000"), (6, " 12::2::2.5::1000000100 "), (7, "12::2::2.5::5"),
    (8, "13::1::5::1000000200"),
]


def test_catalog_stream_gives_one_catalog_for_any_order(spark):
    """Made-up lines: later ones land first, one file lands twice, one line is bad."""
    films = spark.createDataFrame(FILMS, FILMS_SCHEMA)
    lines = [(1, "1::Alpha (2001)::War"), (2, "3::Gamma (2002)::War"), (3, "no fields"), (4, "1::Alpha (2003)::Drama"), (5, "3::Gamma (2004)::Crime")]
    want = {(1, "Alpha (2003)", "Drama", "changed"), (2, "Beta (1999)", "Comedy|Drama", "kept"), (3, "Gamma (2004)", "Crime", "added")}
    for order in ([4, 3], [2, 0], [1], [4, 3, 2]), ([0, 1, 2, 3, 4],):
        source, out = (tempfile.mkdtemp(prefix=f"stream-{x}-", dir="/tmp") for x in ("src", "out"))
        for part in order:
            _land(spark.createDataFrame([lines[k] for k in part], LINES_SCHEMA), source)
            found = jobs.catalog_upsert_stream(spark, source, films, out)
        assert {tuple(x) for x in found.collect()} == want
        assert [x["line_no"] for x in jobs.BatchTable(spark, f"{out}/quarantine", jobs.QUARANTINE_SCHEMA).read().collect()] == [3]
