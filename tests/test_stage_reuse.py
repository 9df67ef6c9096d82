"""Finished stages are reused only while the input files stay the same, and
batches that arrive one after the other add up."""

from __future__ import annotations

import datetime as dt

from reelstats.plans import explore

LOADED = dt.datetime(2005, 1, 1)
LOG = [(k, k, 1, 4.0, 1_100_000_000 + k, LOADED) for k in range(1, 6)]


def put(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def put_log(spark, folder, rows):
    put(spark, folder, "ratings", rows,
        "rating_id long, user_id long, movie_id long, rating double, epoch_s long, loaded_at timestamp")


def put_lines(spark, folder, name, lines):
    put(spark, folder, name, list(enumerate(lines, 1)), "line_no long, line string")


def made_up_folder(spark, tmp_path) -> str:
    folder = str(tmp_path)
    put_log(spark, folder, LOG)
    put(spark, folder, "films", [(1, "One (1999)", "Drama")], "movie_id long, title string, genres string")
    put_lines(spark, folder, "film_lines", ["2::Two (2000)::Comedy"])
    put_lines(spark, folder, "rating_lines", ["7::2::3.5::1100000100"])
    return folder


def test_new_rows_in_a_known_folder_are_seen(spark, tmp_path):
    folder = made_up_folder(spark, tmp_path)
    assert explore.clean_rating_log(spark, folder).count() == 5
    put_log(spark, folder, [*LOG, (9, 9, 1, 2.0, 1_100_000_009, LOADED)])
    assert explore.clean_rating_log(spark, folder).count() == 6
