"""Query functions: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder with the project tables (ratings, films,
rating_lines, film_lines) as parquet. Jobs that the product writes as tables
(clean log, quarantine, stages) store them under the session's shared
checkpoint folder and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import cleaning, features, profiles, stats
from reelstats.plans.base import Inputs
from reelstats.sources.stages import StageStore


# --- rating log ------------------------------------------------------------

def clean_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct records of the rating log; rejects are written to a
    quarantine table beside it."""
    inp = Inputs(spark, data_dir)
    clean, quarantine = cleaning.clean_rating_log(inp.ratings, inp.films)
    store = StageStore.for_run(spark, "clean_rating_log", data_dir)
    store.write("quarantine", quarantine)
    return store.write("clean_log", clean)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).current


def rated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).rated


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_profile(Inputs(spark, data_dir).rated)


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile(Inputs(spark, data_dir).ratings)


def interaction_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.interaction_sparsity(Inputs(spark, data_dir).clean_log)


def guest_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.guest_account_profile(Inputs(spark, data_dir).clean_log)


def load_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.load_latency_profile(Inputs(spark, data_dir).ratings)


# --- film catalog ----------------------------------------------------------

def title_year_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.title_year_parse(Inputs(spark, data_dir).films)


def genre_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.genre_columns(Inputs(spark, data_dir).films)


def genre_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.genre_level_shares(Inputs(spark, data_dir).films)


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.title_words(Inputs(spark, data_dir).films)


def title_words_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.title_words_wide(Inputs(spark, data_dir).films)


def word_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.word_frequency_summary(Inputs(spark, data_dir).films)


# --- per-rating features ---------------------------------------------------

def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_parts(Inputs(spark, data_dir).rated)


def prior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prior_counts(Inputs(spark, data_dir).stored_rated)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feature rows, written as a stage table."""
    inp = Inputs(spark, data_dir)
    store = StageStore.for_run(spark, "clean_rows", data_dir)
    return store.write("clean_rows", inp.clean_rows)


def early_reviewer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.early_reviewer_flag(Inputs(spark, data_dir).clean_rows)


def negative_age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.negative_age_audit(Inputs(spark, data_dir).clean_rows)


def early_reviewer_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.early_reviewer_share_by_year(Inputs(spark, data_dir).clean_rows)


def user_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.batch_counts(Inputs(spark, data_dir).rated, "user_id")


def film_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.batch_counts(Inputs(spark, data_dir).rated, "movie_id")


def user_daily_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_daily_running(Inputs(spark, data_dir).stored_rated)


def film_monthly_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.film_monthly_running(Inputs(spark, data_dir).stored_rated)


# --- statistics --------------------------------------------------------------

def rating_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_value_shares(features.with_user_type(Inputs(spark, data_dir).clean_rows))


def daily_mean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_mean_tests(Inputs(spark, data_dir).rated)


def numeric_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.numeric_column_means(Inputs(spark, data_dir).clean_rows)


def mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_of_means(Inputs(spark, data_dir).rated)


def id_mean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.id_mean_tests(Inputs(spark, data_dir).rated)


def id_mean_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.id_mean_comparison(Inputs(spark, data_dir).rated)


def genre_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_pair_summary(Inputs(spark, data_dir).clean_rows)


def user_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = features.with_user_type(Inputs(spark, data_dir).clean_rows)
    return stats.welch_test(typed, "user_type", "rating", "Critic", "Regular")


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = features.with_user_type(Inputs(spark, data_dir).clean_rows)
    return stats.chi_square_independence(typed, "genre_1", "user_type")


def genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return stats.genre_rating_quantiles(inp.rated, inp.films)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_histogram(Inputs(spark, data_dir).rated)


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_density(features.with_user_type(Inputs(spark, data_dir).clean_rows))


def rating_qq_table(spark: SparkSession, data_dir: str, n: int = 10000,
                    seed: int = 1) -> DataFrame:
    return stats.rating_qq_table(Inputs(spark, data_dir).rated, n, seed)


def rating_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    rated = Inputs(spark, data_dir).rated.select("rating_id", "user_id", "movie_id", "rating")
    return stats.seeded_sample(rated, n, seed)


def monthly_local_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_local_trend(Inputs(spark, data_dir).rated)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "DataFrame", "SparkSession", "F", "cleaning", "features", "profiles", "stats", "Inputs",
    "StageStore", "annotations"}]
