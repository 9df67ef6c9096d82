"""Genre clustering and the effects model as query functions.

The model queries share one preparation: rated rows → three-way split →
clean rows → genre clusters fitted on the training films → feature table →
scaler fitted on train. Each piece is written once as a stage table under
the shared checkpoint folder and reused by later queries and restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import effects, features, kmodes, scaling, split
from reelstats.operators.common import broadcast_if_small, split_join
from reelstats.plans.base import Inputs
from reelstats.sources.stages import StageStore, materialize

GENRE_ATTRS = ["genre_1", "genre_2"]
DEFAULT_K = 36
DEFAULT_SEED = 2024


# --- genre clusters ----------------------------------------------------------

def genre_objects(films: DataFrame, rated: DataFrame, width: int | None = None) -> DataFrame:
    """One row per film with rated rows: movie_id, genre_1, genre_2."""
    g = features.genre_columns(films, width).select("movie_id", *GENRE_ATTRS)
    return g.join(rated.select("movie_id").distinct(), "movie_id", "left_semi")


def count_bounds(objects: DataFrame) -> DataFrame:
    vals = (objects.select(F.col("genre_1").alias("v"))
            .unionByName(objects.select(F.col("genre_2").alias("v"))).distinct())
    k_min = vals.count()
    k_max = objects.select(*GENRE_ATTRS).distinct().count()
    n = objects.count()
    return objects.sparkSession.createDataFrame([(k_min, k_max, n)],
                                                "k_min bigint, k_max bigint, n_films bigint")


def fit_genre_clusters(objects: DataFrame, k: int = DEFAULT_K, seed: int = 1) -> DataFrame:
    """movie_id, cluster, mode_1, mode_2, distance, cost for one k (capped
    at the number of distinct combinations)."""
    k_max = objects.select(*GENRE_ATTRS).distinct().count()
    k = max(1, min(int(k), k_max))
    assigned, modes, _ = kmodes.fit(objects, GENRE_ATTRS, [k], weighted=True, seed=seed)
    per_combo = assigned.join(modes, ["k", "cluster"]).select(
        *GENRE_ATTRS, "cluster", F.col("m0").alias("mode_1"), F.col("m1").alias("mode_2"),
        "distance", "w")
    cost = float(per_combo.agg(F.sum(F.col("w") * F.col("distance"))).first()[0] or 0.0)
    return (objects.join(broadcast_if_small(per_combo.drop("w")), GENRE_ATTRS)
            .select("movie_id", F.col("cluster").cast("int"), "mode_1", "mode_2", "distance",
                    F.lit(cost).alias("cost")))


def cluster_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return count_bounds(genre_objects(inp.films, inp.rated, inp.genre_width))


def genre_kmodes_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                     seed: int = 1) -> DataFrame:
    """Film clusters; the film-to-cluster and modes tables are written."""
    inp = Inputs(spark, data_dir)
    store = StageStore.for_run(spark, "genre_kmodes_fit", data_dir, k, seed)
    out = store.write("film_clusters", lambda: fit_genre_clusters(
        materialize(genre_objects(inp.films, inp.rated, inp.genre_width), "film-genres"), k, seed))
    store.write("modes", out.select("cluster", "mode_1", "mode_2").distinct())
    return out


def genre_cost_sweep(objects: DataFrame, seed: int = 1) -> DataFrame:
    k_min = objects.select(F.col("genre_1").alias("v")).unionByName(
        objects.select(F.col("genre_2").alias("v"))).distinct().count()
    k_max = objects.select(*GENRE_ATTRS).distinct().count()
    ks = list(range(min(k_min, k_max), k_max + 1))
    assigned, _, iters = kmodes.fit(objects, GENRE_ATTRS, ks, weighted=True, seed=seed)
    return kmodes.sweep_costs(assigned, iters)


def kmodes_cost_sweep(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return genre_cost_sweep(genre_objects(inp.films, inp.rated, inp.genre_width), seed)


def kmodes_cost_trend(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    return kmodes.linear_trend(materialize(kmodes_cost_sweep(spark, data_dir, seed)))


def choose_cluster_count(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    return kmodes.choose_k(kmodes_cost_trend(spark, data_dir, seed))


def title_word_kmodes_sweep(spark: SparkSession, data_dir: str, k_from: int = 3,
                            k_to: int | None = None, seed: int = 1) -> DataFrame:
    """Simple-matching k-modes over each film's first title word."""
    films = Inputs(spark, data_dir).films
    objects = features.title_words_wide(films).select("movie_id", "word_1")
    distinct = objects.select("word_1").distinct().count()
    top = distinct if k_to is None else min(int(k_to), distinct)
    ks = list(range(min(k_from, top), top + 1))
    assigned, _, _ = kmodes.fit(objects, ["word_1"], ks, weighted=False, seed=seed)
    return kmodes.sweep_costs(assigned)


def cluster_labels(clean: DataFrame, clusters: DataFrame) -> DataFrame:
    """Clean rows without genre level columns, plus genre_cluster."""
    table = broadcast_if_small(clusters.select("movie_id", F.col("cluster").cast("int")
                                               .alias("genre_cluster")))
    keep = [c for c in clean.columns if not c.startswith("genre_")]
    return clean.select(*keep).join(table, "movie_id", "left")


def genre_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    clusters = genre_kmodes_fit(spark, data_dir)
    labelled = cluster_labels(inp.clean_rows, clusters)
    return labelled.select("rating_id", "user_id", "movie_id", "rating", "genre_cluster")


def user_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = genre_cluster_labels(spark, data_dir).where(F.col("genre_cluster").isNotNull())
    per = labelled.groupBy("user_id", "genre_cluster").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("user_id").agg(F.sum("n").alias("_t"))
    return (per.join(totals, "user_id")
            .select("user_id", "genre_cluster", F.col("n").cast("bigint"),
                    (F.col("n") / F.col("_t")).alias("share")))


# --- feature table -------------------------------------------------------------

FEATURE_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "film_age", "genre_cluster",
                   "user_type", "user_reviews_day", "user_reviews_day_accumulated",
                   "movie_reviews_year_month", "movie_reviews_day_accumulated"]


def build_feature_table(rated: DataFrame, films: DataFrame, clusters: DataFrame,
                        id_col: str = "rating_id") -> DataFrame:
    """Clean rows with cluster, user type and batch running counts, without
    genre levels and the finest calendar parts. Part and source_id of ``rated``,
    if any, are kept. Only users with early ratings are looked up; all others are regular."""
    early = features.described(rated, films).where("film_age < 0")
    flags = features.early_reviewer_flag(early).select("user_id", "user_type")
    counted = features.with_activity(rated, id_col)
    typed = features.described(split_join(counted, flags, "user_id", "left").na.fill("Regular", ["user_type"]), films)
    return cluster_labels(typed, clusters).select(
        id_col, "user_id", "movie_id", "rating", "ts", "name", "release_year",
        "film_age", "year", "month", "day", "day_of_year", "weekday", "hour",
        "user_reviews", "movie_reviews", "genre_cluster", "user_type",
        "user_reviews_day", "user_reviews_day_accumulated",
        "movie_reviews_year_month", "movie_reviews_day_accumulated",
        *[c for c in ("part", "source_id") if c in rated.columns])


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected feature table, written as a stage (all feature columns);
    returns its listed columns."""
    inp = Inputs(spark, data_dir)
    clusters = genre_kmodes_fit(spark, data_dir)
    store = StageStore.for_run(spark, "feature_table", data_dir)
    stored = store.write("feature_table", lambda: build_feature_table(
        inp.stored_rated, inp.films, clusters))
    return stored.select(*FEATURE_COLUMNS)


# --- model preparation -------------------------------------------------------

def log_files(data_dir: str) -> list[str]:
    """What a model of the rating log is fitted on."""
    return [f"{data_dir}/ratings.parquet", f"{data_dir}/films.parquet"]


class ModelData:
    """Train / test / holdout feature rows, the train scaler and the train
    film clusters for one input and seed, as stage tables. Each stage is
    built only when it is missing and read from storage afterwards.

    ``rated`` holds id_col, user_id, movie_id, rating, ts; ``films`` the
    catalog the rows are described by."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 seed: int = DEFAULT_SEED, k: int = DEFAULT_K, *, rated: DataFrame | None = None,
                 films: DataFrame | None = None, id_col: str = "rating_id",
                 store: StageStore | None = None):
        self.spark = spark
        if rated is None:
            inp = Inputs(spark, data_dir)
            store = store or StageStore.for_run(spark, "model_data", log_files(data_dir), seed, k)
            rated, films = inp.stored_rated, inp.films
        self.rated, self.films, self.id_col, self.store = rated, films, id_col, store
        self.seed, self.k = seed, k
        self._memo: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self.store.write(name, build)
        return self._memo[name]

    def split_rows(self) -> DataFrame:
        """The rated rows with their part, without the film's title and genres."""
        return self._stage("split", lambda: split.with_parts(self.rated.drop("title", "genres"), self.seed, self.id_col))

    def parts(self) -> DataFrame:
        return self.split_rows().select(self.id_col, "part")

    def rated_part(self, name: str) -> DataFrame:
        """The rated rows of one part, described by their film."""
        catalog = broadcast_if_small(self.films.select("movie_id", "title", "genres"))
        return self.split_rows().where(F.col("part") == name).join(catalog, "movie_id").select(
            *dict.fromkeys([*self.rated.columns, "title", "genres"]), "part")

    def write_parts(self) -> None:
        """Train, test and holdout rows as tables of their own."""
        for name in ("train", "test", "holdout"):
            self.store.write(name, lambda name=name: self.rated_part(name))

    def clean_rows(self) -> DataFrame:
        """The cleaned rows, with the counts that the feature rows hold already."""
        counted = self.features().select(self.id_col, "user_id", "movie_id", "rating", "ts", "user_reviews", "movie_reviews")
        return self._stage("clean_rows", lambda: features.clean_rows(counted, self.films, self.id_col))

    def clusters(self) -> DataFrame:
        def build():
            train_films = self.split_rows().where(F.col("part") == "train").select("movie_id")
            objects = genre_objects(self.films, train_films)
            return fit_genre_clusters(objects, self.k)
        return self._stage("film_clusters", build)

    def features(self) -> DataFrame:
        return self._stage("features", lambda: build_feature_table(
            self.split_rows(), self.films, self.clusters(), self.id_col))

    def part(self, name: str) -> DataFrame:
        return self.features().where(F.col("part") == name)

    def scaler(self) -> DataFrame:
        return self._stage("scaler", lambda: scaling.scale_fit(self.part("train")))

    def scaled(self, name: str) -> DataFrame:
        values = scaling.scaler_values(self.scaler())
        return self.part(name).select(
            F.col(self.id_col).alias("rating_id"), "user_id", "movie_id", "genre_cluster",
            "rating", scaling.scaled("rating", values).alias("rating_scaled"),
            scaling.scaled("year", values).alias("year_scaled"))


def scale_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.scale_fit(Inputs(spark, data_dir).clean_rows)


def scale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = Inputs(spark, data_dir).clean_rows
    return scaling.scale_apply(clean, scaling.scale_fit(clean))


def user_mean_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.user_mean_effects(Inputs(spark, data_dir).rated)


def film_mean_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = Inputs(spark, data_dir).rated
    return scaling.film_mean_effects(rated, scaling.user_mean_effects(rated))


def stratified_split(spark: SparkSession, data_dir: str, p: float = 0.8,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    return split.stratified_split(Inputs(spark, data_dir).stored_rated, p, seed)


def balance_holdout(spark: SparkSession, data_dir: str, p: float = 0.1,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Balance a seeded 10 % candidate set against the remaining rows."""
    rated = Inputs(spark, data_dir).stored_rated.select("rating_id", "user_id", "movie_id", "rating")
    return split.balance_holdout(split.with_selection(rated, p, seed), "selected")


def three_way_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split assignment; train, test and holdout are also written as
    separate tables, reused on restart."""
    data = ModelData(spark, data_dir, seed)
    data.write_parts()
    return data.parts()


# --- effects model -----------------------------------------------------------

class ModelRun:
    """The fitted sequential model over ModelData, with refits and scores. All tables
    of the fit are stages beside the data, so every query of one model reads the same
    fit, and a stopped fit goes on after its last finished effect."""

    def __init__(self, data: ModelData, mode: str = "ridge"):
        self.data, self.mode = data, mode
        train, test = effects.model_frames(data.scaled("train"), data.scaled("test"))
        self.fit = effects.fit_sequence(train, test, mode=mode, stage=self._stage)

    def _stage(self, name: str, build) -> DataFrame:
        return self.data.store.write(f"{self.mode}_{name}", build)

    def refits(self):
        return {name: effects.refit_film_effect(self.fit.states[state], self.mode, name, self._stage)
                for name, state in (("without_b5", "b4"), ("without_b4_b5", "b3"))}

    def final_coefs(self) -> dict[str, DataFrame]:
        coefs = dict(self.fit.coefs)
        coefs["b6"] = self.refits()["without_b4_b5"][0]
        return coefs

    def holdout_scores(self) -> DataFrame:
        values = scaling.scaler_values(self.data.scaler())
        rows = self.data.scaled("holdout")
        pred = effects.predict(rows, self.fit.intercept, self.final_coefs(),
                               ["b1", "b2", "b3", "b6"])
        return pred.select("rating_id", "rating", "rating_scaled", "prediction_scaled",
                           scaling.unscaled(F.col("prediction_scaled"), "rating", values)
                           .alias("prediction"))


def effects_model_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                      mode: str = "ridge") -> DataFrame:
    return reduce(DataFrame.unionByName, ModelRun(ModelData(spark, data_dir, seed), mode).fit.coefs.values())


def effect_penalty_curve(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         mode: str = "ridge") -> DataFrame:
    return effects.curves_table(ModelRun(ModelData(spark, data_dir, seed), mode).fit)


def nested_model_rmse(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                      mode: str = "ridge") -> DataFrame:
    return effects.nested_table(ModelRun(ModelData(spark, data_dir, seed), mode).fit)


def elimination_table(run: ModelRun) -> DataFrame:
    refits = run.refits()
    rows = [("full", run.fit.nested[-1][1], run.fit.penalties["b6"], False),
            ("without_b5", refits["without_b5"][2], refits["without_b5"][1], False),
            ("without_b4_b5", refits["without_b4_b5"][2], refits["without_b4_b5"][1], True)]
    return run.data.spark.createDataFrame(
        rows, "model string, rmse double, penalty double, final boolean")


def backward_elimination(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         mode: str = "ridge") -> DataFrame:
    return elimination_table(ModelRun(ModelData(spark, data_dir, seed), mode))


def scoring_features(spark: SparkSession, data_dir: str,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout rows with train clusters and the train scaler."""
    data = ModelData(spark, data_dir, seed)
    return data.scaled("holdout").select("rating_id", "user_id", "movie_id", "genre_cluster",
                                         "rating_scaled", "year_scaled")


def score_holdout(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                  mode: str = "ridge") -> DataFrame:
    run = ModelRun(ModelData(spark, data_dir, seed), mode)
    stored = run.data.store.write(f"{mode}_holdout_predictions", run.holdout_scores)
    return stored.select("rating_id", "rating", "prediction_scaled", "prediction")


def holdout_summary(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction_scaled") - F.col("rating_scaled"), 2)))
        .alias("rmse_scaled"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))


def holdout_rmse(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 mode: str = "ridge") -> DataFrame:
    run = ModelRun(ModelData(spark, data_dir, seed), mode)
    return holdout_summary(run.holdout_scores())
