"""Shared inputs of the query functions: each reads the project tables from
a folder and derives the common stages (clean log, rated rows, clean rows)
with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import cleaning, features
from reelstats.sources import tables
from reelstats.sources.stages import StageStore


class Inputs:
    """Lazily derived tables over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, object] = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def ratings(self) -> DataFrame:
        return self._get("ratings", lambda: tables.read_ratings(self.spark, self.data_dir))

    @property
    def films(self) -> DataFrame:
        return self._get("films", lambda: tables.read_films(self.spark, self.data_dir))

    @property
    def rating_lines(self) -> DataFrame:
        return self._get("rating_lines",
                         lambda: tables.read_rating_lines(self.spark, self.data_dir))

    @property
    def film_lines(self) -> DataFrame:
        return self._get("film_lines", lambda: tables.read_film_lines(self.spark, self.data_dir))

    @property
    def clean_log(self) -> DataFrame:
        return self._get("clean_log",
                         lambda: cleaning.clean_rating_log(self.ratings, self.films)[0])

    @property
    def current(self) -> DataFrame:
        return self._get("current", lambda: cleaning.current_ratings(self.clean_log))

    @property
    def rated(self) -> DataFrame:
        return self._get("rated", lambda: cleaning.rated_rows(self.current, self.films))

    @property
    def stored_rated(self) -> DataFrame:
        """The rated rows without the film's title and genres, written once for the
        folder's files as they are now. For steps that read them more than once."""
        files = [tables.table_path(self.data_dir, x) for x in ("ratings", "films")]
        return self._get("stored_rated", lambda: StageStore.for_run(self.spark, "rated_rows", files).write(
            "rated_rows", lambda: self.rated.drop("title", "genres")))

    @property
    def genre_width(self) -> int:
        return self._get("genre_width", lambda: features.genre_width(self.films))

    @property
    def clean_rows(self) -> DataFrame:
        return self._get("clean_rows", lambda: features.clean_rows(
            self.stored_rated, self.films, width=self.genre_width))
