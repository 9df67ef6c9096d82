"""Readers for the four project tables, each with a declared schema.

All readers take the folder that holds ``<name>.parquet`` and select only the
declared columns, so Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FILMS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "films": FILMS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "film_lines": LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def read_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "films")


def read_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def read_film_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_lines")
