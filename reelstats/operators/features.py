"""Feature engineering over the rated rows and the film catalog.

Film-level parsing (title/year, genre columns, title words) runs on the
catalog, which is far smaller than the rating log, and is joined to the
ratings by movie_id. Per-user and per-film counts never use a window over a
whole user or film: see ``reelstats.operators.common``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import text
from reelstats.functions.calendar import DAY_S, calendar_columns
from reelstats.operators.common import broadcast_if_small, deal, heavy_keys, quantiles_from_counts, split_join

GENRE_WIDTH_DEFAULT = 8


# --- film catalog ------------------------------------------------------

def title_year_parse(films: DataFrame) -> DataFrame:
    """movie_id, name, release_year (last ' (dddd)' of the trimmed title),
    matched."""
    t = F.col("title")
    return films.select("movie_id", text.title_name(t).alias("name"),
                        text.title_year(t).alias("release_year"),
                        text.title_matched(t).alias("matched"))


def genre_width(films: DataFrame) -> int:
    """Largest number of non-empty genre parts over the catalog."""
    n = films.agg(F.max(F.size(text.genre_parts(F.col("genres"))))).first()[0]
    return max(int(n or 0), 1)


def genre_columns(films: DataFrame, width: int | None = None) -> DataFrame:
    """movie_id, n_genres, genre_1 … genre_<width> padded with 'None'."""
    width = width or genre_width(films)
    parts = text.genre_parts(F.col("genres"))
    return (films.select("movie_id", parts.alias("_parts"))
            .select("movie_id", F.size("_parts").cast("int").alias("n_genres"),
                    *[text.padded(F.col("_parts"), i).alias(f"genre_{i}")
                      for i in range(1, width + 1)]))


def film_attributes(films: DataFrame, width: int | None = None) -> DataFrame:
    """Parsed title and genre columns per film, ready to join to ratings."""
    return title_year_parse(films).drop("matched").join(
        genre_columns(films, width).drop("n_genres"), "movie_id")


def genre_level_shares(films: DataFrame) -> DataFrame:
    """For each genre position and level: films carrying it and their share
    of all films."""
    g = genre_columns(films)
    width = len([c for c in g.columns if c.startswith("genre_")])
    n_films = films.count()
    long = g.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"genre_{i}").alias("level"))
        for i in range(1, width + 1)])).alias("p")).select("p.*")
    return (long.groupBy("position", "level").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("position").cast("int"), "level", F.col("n").cast("bigint"),
                    (F.col("n") / F.lit(float(n_films))).alias("share")))


def title_words(films: DataFrame) -> DataFrame:
    """One row per word of each film's name: movie_id, position, word."""
    names = title_year_parse(films)
    return (names.select("movie_id", F.posexplode(text.words(F.col("name"))).alias("p", "word"))
            .select("movie_id", (F.col("p") + 1).cast("int").alias("position"), "word"))


def title_words_wide(films: DataFrame) -> DataFrame:
    """One row per film with word_1 … word_n ('None' past the name's end);
    n is the largest word count, so the schema follows the data."""
    names = title_year_parse(films).select("movie_id", text.words(F.col("name")).alias("_w"))
    n = max(int(names.agg(F.max(F.size("_w"))).first()[0] or 0), 1)
    return names.select("movie_id", *[text.padded(F.col("_w"), i).alias(f"word_{i}")
                                      for i in range(1, n + 1)])


def word_frequency_summary(films: DataFrame) -> DataFrame:
    """Counts per distinct word: how many words, their mean, sample sd,
    median, mode (ties to the smallest count), min and max."""
    counts = title_words(films).groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    basic = counts.agg(F.count(F.lit(1)).alias("n_words"), F.avg("c").alias("mean"),
                       F.stddev_samp("c").alias("sd"), F.min("c").alias("min"),
                       F.max("c").alias("max"))
    one = counts.withColumn("_g", F.lit(1))
    median = quantiles_from_counts(one, "_g", "c", {"median": 0.5}).select("_g", "median")
    mode = (one.groupBy("_g", "c").agg(F.count(F.lit(1)).alias("_k"))
            .groupBy("_g").agg(F.min_by("c", F.struct(-F.col("_k"), F.col("c"))).alias("mode")))
    return (basic.withColumn("_g", F.lit(1)).join(median, "_g", "left").join(mode, "_g", "left")
            .select(F.col("n_words").cast("bigint"), "mean", "sd", "median",
                    F.col("mode").cast("bigint"), F.col("min").cast("bigint"),
                    F.col("max").cast("bigint")))


# --- per rating ----------------------------------------------------------

def with_epoch(rows: DataFrame) -> DataFrame:
    return rows if "epoch_s" in rows.columns else rows.withColumn("epoch_s", F.unix_seconds("ts"))


def calendar_parts(rows: DataFrame, id_col: str = "rating_id") -> DataFrame:
    cal = calendar_columns(F.col("epoch_s"))
    return with_epoch(rows).select(id_col, *[v.alias(k) for k, v in cal.items()])


def _dated(rows: DataFrame) -> DataFrame:
    """Rows with their day and month as numbers."""
    cal = calendar_columns(F.col("epoch_s"))
    return with_epoch(rows).withColumns({"_day": F.floor(F.col("epoch_s") / DAY_S).cast("int"), "_month": cal["year"] * 12 + cal["month"]})


# A user or film with more rows is dealt over several tasks, by month.
HEAVY_ROWS = 1_000_000


def _counted(rows: DataFrame, base: DataFrame, key: str, period: str, id_col: str, position: str, within: str, before: str) -> DataFrame:
    """``rows`` with three counts of rows of the same key: ``position``, those before this
    one by time and id, ``within`` its period ('_day' or '_month'), and ``before`` that period.

    Rows are dealt by key and sorted once. Heavy keys are found in ``base``, which has
    the same keys and times; each of their months is counted apart and added to those before it.
    Rows without the key or a time are left out."""
    rows, base = [x.na.drop(subset=[key, "epoch_s" if "epoch_s" in x.columns else "ts"]) for x in (rows, base)]
    total, heavy = heavy_keys(base, key, HEAVY_ROWS)
    keys = [key, "_part"] if heavy else [key]
    if heavy:
        month = F.when(F.col(key).isin(heavy), F.col("_month")).otherwise(0)
        rows = _dated(rows).withColumn("_part", month).select(*rows.columns, "_part")
    same = Window.partitionBy(*keys, period)
    found = (_dated(deal(rows, total, *keys))  # dates are made after the shuffle, which is smaller without them
             .withColumn(position, F.row_number().over(Window.partitionBy(*keys).orderBy(period, "epoch_s", id_col)).cast("bigint") - 1)
             .withColumns({within: F.count(F.lit(1)).over(same), before: F.min(position).over(same)}))
    if heavy:
        earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        months = (_dated(base).where(F.col(key).isin(heavy)).groupBy(key, F.col("_month").alias("_part")).count()
                  .select(key, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier")))
        added = F.coalesce("_earlier", F.lit(0))
        found = found.join(F.broadcast(months), keys, "left").withColumns({position: F.col(position) + added, before: F.col(before) + added})
    return found.select(*[c for c in rows.columns if c != "_part"], position, within, before)


def _by_user(rows: DataFrame, base: DataFrame, id_col: str) -> DataFrame:
    return _counted(rows, base, "user_id", "_day", id_col, "user_reviews", "user_reviews_day", "user_reviews_day_accumulated")


def _by_film(rows: DataFrame, base: DataFrame, id_col: str) -> DataFrame:
    return _counted(rows, base, "movie_id", "_month", id_col, "movie_reviews", "movie_reviews_year_month", "movie_reviews_day_accumulated")


def with_activity(rows: DataFrame, id_col: str = "rating_id") -> DataFrame:
    """``rows`` with the counts of ``prior_counts``, ``user_daily_running`` and
    ``film_monthly_running``. Rows are dealt once by user and once by film, and keep
    their columns, so nothing is joined by id. ``rows`` is read several times."""
    return _by_film(_by_user(rows, rows, id_col), rows, id_col)


def prior_counts(rows: DataFrame, id_col: str = "rating_id") -> DataFrame:
    """Per row: earlier rows of the same user and of the same film, ordered
    by (ts, id)."""
    r = with_epoch(rows).select(id_col, "user_id", "movie_id", "epoch_s")
    return with_activity(r, id_col).select(id_col, "user_reviews", "movie_reviews")


CLEAN_CALENDAR = ["year", "month", "day", "day_of_year", "weekday", "hour"]


def described(rows: DataFrame, films: DataFrame, width: int | None = None) -> DataFrame:
    """``rows`` with calendar parts and their film's parsed title, genre columns and age."""
    attrs = broadcast_if_small(film_attributes(films, width or genre_width(films)))
    cal = calendar_columns(F.col("epoch_s"))
    return (with_epoch(rows).join(attrs, "movie_id", "left").withColumns({k: cal[k] for k in CLEAN_CALENDAR})
            .withColumn("film_age", (F.col("year") - F.col("release_year")).cast("int")))


def clean_rows(rows: DataFrame, films: DataFrame, id_col: str = "rating_id",
               width: int | None = None) -> DataFrame:
    """The cleaned feature row: rating, ids, ts, parsed title, genre
    columns, calendar parts, film age and prior counts. ``rows`` may have the counts
    of ``with_activity`` already."""
    width = width or genre_width(films)
    counted = rows if "user_reviews" in rows.columns else with_activity(
        with_epoch(rows).select(id_col, "user_id", "movie_id", "rating", "ts", "epoch_s"), id_col)
    genre_cols = [f"genre_{i}" for i in range(1, width + 1)]
    return described(counted, films, width).select(
        id_col, "user_id", "movie_id", "rating", "ts", "name", "release_year",
        "film_age", *genre_cols, *CLEAN_CALENDAR, "user_reviews", "movie_reviews")


def early_reviewer_flag(clean: DataFrame) -> DataFrame:
    """'Critic' for users with any rating before the film's release year."""
    return (clean.groupBy("user_id")
            .agg(F.count_if(F.col("film_age") < 0).alias("n_early"))
            .select("user_id",
                    F.when(F.col("n_early") > 0, "Critic").otherwise("Regular").alias("user_type"),
                    F.col("n_early").cast("bigint")))


def with_user_type(clean: DataFrame) -> DataFrame:
    """Rows with their user's type."""
    return split_join(clean, early_reviewer_flag(clean).select("user_id", "user_type"), "user_id")


def negative_age_audit(clean: DataFrame) -> DataFrame:
    early = clean.where(F.col("film_age") < 0)
    by_age = early.groupBy("film_age").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("age").alias("dimension"), F.col("film_age").cast("string").alias("value"),
        F.lit(None).cast("string").alias("name"), "n")
    by_user = early.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("user").alias("dimension"), F.col("user_id").cast("string").alias("value"),
        F.lit(None).cast("string").alias("name"), "n")
    by_film = early.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.max("name").alias("name")).select(
        F.lit("film").alias("dimension"), F.col("movie_id").cast("string").alias("value"),
        "name", "n")
    return by_age.unionByName(by_user).unionByName(by_film).withColumn(
        "n", F.col("n").cast("bigint"))


def early_reviewer_share_by_year(clean: DataFrame) -> DataFrame:
    per = with_user_type(clean).groupBy("year", "user_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year")
    return per.select(F.col("year").cast("int"), "user_type", F.col("n").cast("bigint"),
                      (F.col("n") / F.sum("n").over(w)).alias("share"))


LEVELS = {7: "y", 3: "ym", 1: "ymd", 0: "ymdh"}


def batch_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per key at year / year-month / day / hour granularity, in one
    pass (grouping sets); parts finer than the level are null."""
    cal = calendar_columns(F.col("epoch_s"))
    parts = with_epoch(rows).select(key, *[cal[c].alias(c) for c in ["year", "month", "day", "hour"]])
    sets = [[key, "year"], [key, "year", "month"], [key, "year", "month", "day"],
            [key, "year", "month", "day", "hour"]]
    g = parts.groupingSets(sets, key, "year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    level = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return g.select(key, level[F.col("_gid")].alias("level"), "year", "month", "day", "hour",
                    F.col("n").cast("bigint"))


def user_daily_running(rows: DataFrame, id_col: str = "rating_id") -> DataFrame:
    r = with_epoch(rows).select(id_col, "user_id", "epoch_s")
    return _by_user(r, r, id_col).select(id_col, "user_reviews_day", "user_reviews_day_accumulated")


def film_monthly_running(rows: DataFrame, id_col: str = "rating_id") -> DataFrame:
    r = with_epoch(rows).select(id_col, "movie_id", "epoch_s")
    return _by_film(r, r, id_col).select(id_col, "movie_reviews_year_month", "movie_reviews_day_accumulated")
