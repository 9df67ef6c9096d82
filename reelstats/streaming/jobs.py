"""Structured Streaming jobs over folders where feed and log files land.

Every job reads its source folder with the file stream source (files are
taken once, in arrival order, ``files_per_batch`` per micro-batch), keeps its
progress in a checkpoint folder and runs with an available-now trigger: it
processes what has landed, commits, and stops. Running it again after new
files land, or after a stop at any point, continues from the checkpoint.

Sinks are written from ``foreachBatch`` as one folder per micro-batch id,
committed by an atomic rename. A micro-batch that is replayed after a stop
finds its folder already committed and writes nothing, so no row is lost or
written twice.

Keyed results (current rating per pair, counts per user and day, per film
and user) come from Spark's stateful streaming aggregation in update mode:
each micro-batch emits the new totals of the keys it touched, and the keyed
table is the latest emitted row per key (merge on read). Every
``MERGE_EVERY`` micro-batches these rows are merged into one table, so a
read opens that table and the few batches since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.calendar import utc_date
from reelstats.functions.feeds import parse_film_line, parse_rating_line, valid_epoch, valid_rating
from reelstats.operators.common import broadcast_if_small
from reelstats.operators.feeds import CATALOG_COLUMNS, parse_film_lines, upsert_catalog
from reelstats.sources.stages import StageStore, fingerprint
from reelstats.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA

# State of the stateful operators (seen rating ids, per-key totals) grows with
# the log, so it is kept in RocksDB on local disk and in the checkpoint
# rather than on the JVM heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")

# Micro-batches after which a keyed table's rows are merged.
MERGE_EVERY = 50


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """The parquet files landing in ``folder`` as a stream."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


class BatchTable:
    """A table written one micro-batch at a time: folder ``batch_id=N`` per
    batch, committed by rename; a committed batch is never written again."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._store = StageStore(spark, self.path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        name = f"batch_id={batch_id:012d}"
        if not self._store.done(name):
            self._store.write(name, df.select(*self.schema.fieldNames()))

    def read(self) -> DataFrame:
        """Every committed row with its ``batch_id``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        if not self._batch_names():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def _batch_names(self) -> list[str]:
        return self._store.names("batch_id=")


class KeyedTable(BatchTable):
    """A table of the latest row per key, written in update mode. Beside the folders of
    the micro-batches, ``<path>-merged/through=N`` holds the latest rows of all batches up
    to N. Both are committed by a rename, so a stop at any point loses nothing."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 merge_every: int | None = None):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.merge_every = merge_every or MERGE_EVERY
        self._merged = StageStore(spark, f"{self.path}-merged")

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        if len(self._since(self._merged_through())) >= self.merge_every:
            self._merged.write(f"through={batch_id:012d}", self._rows())

    def read(self) -> DataFrame:
        return self._rows().drop("batch_id")

    def _merged_through(self) -> int:
        """The last batch in the merged table; -1 if there is none."""
        return max((int(x.split("=")[1]) for x in self._merged.names("through=")), default=-1)

    def _since(self, batch_id: int) -> list[str]:
        return [x for x in self._batch_names() if int(x.split("=")[1]) > batch_id]

    def _rows(self) -> DataFrame:
        through = self._merged_through()
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        new = [f"{self.path}/{x}" for x in self._since(through)]
        reader = self.spark.read.schema(full)
        rows = reader.option("basePath", self.path).parquet(*new) if new else self.spark.createDataFrame([], full)
        if through >= 0:
            rows = rows.unionByName(self.spark.read.schema(full).parquet(self._merged.path(f"through={through:012d}")))
        return latest_per_key(rows, self.keys)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the largest batch_id per key (merge on read of a keyed
    table written in update mode)."""
    values = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c)
                                                          for c in values])


def _run(stream_df: DataFrame, checkpoint: str, handle, name: str,
         output_mode: str = "append") -> None:
    query = (stream_df.writeStream.queryName(name)
             .outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def valid_log_stream(log: DataFrame, films: DataFrame) -> DataFrame:
    """Stream rows that the rating-log cleaning keeps (rating on the grid,
    time in range, film in the catalog), copies dropped by rating_id.

    The copy check keeps every seen rating_id in the state store; copies can
    arrive at any time, so no watermark limits it."""
    known = broadcast_if_small(films.select("movie_id").distinct())
    checked = (log.where(valid_rating(F.col("rating")) & valid_epoch(F.col("epoch_s")))
               .join(known, "movie_id", "left_semi"))
    return checked.dropDuplicates(["rating_id"])


# --- the rating text feed -------------------------------------------------

PARSED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("status", T.StringType()),
])


def ingest_rating_feed(spark: SparkSession, source_dir: str, out_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Parse rating feed lines as they land: valid rows are appended to
    ``out_dir/ratings``, rejected lines with their text and status to
    ``out_dir/quarantine``. Returns every processed line's status and values
    (line_no, status, user_id, movie_id, rating, epoch_s)."""
    out = out_dir.rstrip("/")
    typed = BatchTable(spark, f"{out}/ratings", PARSED_SCHEMA)
    bad = BatchTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = parse_rating_line(F.col("line"))
        parsed = batch.select("line_no", F.col("line").alias("text"),
                              *[v.alias(k) for k, v in fields.items()]).persist()
        typed.append(parsed.where(F.col("status") == "ok"), batch_id)
        bad.append(parsed.where(F.col("status") != "ok"), batch_id)
        parsed.unpersist()

    lines = read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch)
    _run(lines, f"{out}/_checkpoint", handle, f"rating-feed-{fingerprint(out)}")
    ok = typed.read().select("line_no", F.lit("ok").alias("status"), "user_id", "movie_id",
                             "rating", "epoch_s")
    rejected = bad.read().select("line_no", "status", F.lit(None).cast("bigint").alias("user_id"),
                                 F.lit(None).cast("bigint").alias("movie_id"),
                                 F.lit(None).cast("double").alias("rating"),
                                 F.lit(None).cast("bigint").alias("epoch_s"))
    return ok.unionByName(rejected)


# --- the catalog feed -----------------------------------------------------

def catalog_upsert_stream(spark: SparkSession, source_dir: str, films: DataFrame, out_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """The catalog ``films`` kept up to date from catalog-change lines as they land:
    movie_id, title, genres, source.

    Each micro-batch is merged into the newest catalog and committed as its next version
    by a rename. The catalog remembers the line that each entry is from, so an older line
    never replaces a newer one, and a batch that is merged again after a stop changes
    nothing. Each rejected line is written once to ``out_dir/quarantine``."""
    out = out_dir.rstrip("/")
    store = StageStore(spark, out)
    bad = BatchTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("line_no", F.col("line").alias("text"), *[v.alias(k) for k, v in parse_film_line(F.col("line")).items()]).persist()
        current = store.read_current("catalog")
        store.commit_version("catalog", upsert_catalog(films if current is None else current, parsed))
        known = bad.read().where(F.col("batch_id") != batch_id).select("line_no", "text")
        bad.append(parsed.where("status != 'ok'").dropDuplicates(["line_no", "text"]).join(known, ["line_no", "text"], "left_anti"), batch_id)
        parsed.unpersist()

    _run(read_stream(spark, source_dir, LINES_SCHEMA, files_per_batch), f"{out}/_checkpoint", handle, f"catalog-{fingerprint(out)}")
    current = store.read_current("catalog")
    return (upsert_catalog(films, parse_film_lines(spark.createDataFrame([], LINES_SCHEMA))) if current is None else current).select(*CATALOG_COLUMNS)


# --- the rating log -------------------------------------------------------

def _keyed_stream(spark: SparkSession, source_dir: str, films: DataFrame, out_dir: str,
                  keys: list, aggs: list, schema: T.StructType,
                  files_per_batch: int) -> DataFrame:
    """Run a keyed streaming aggregation of the valid log rows and return
    the keyed table (latest totals per key). ``schema`` lists the key
    columns first, then the aggregates."""
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    table = KeyedTable(spark, f"{out}/table", schema, schema.fieldNames()[:len(keys)])
    log = read_stream(spark, source_dir, RATINGS_SCHEMA, files_per_batch)
    totals = valid_log_stream(log, films).groupBy(*keys).agg(*aggs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)

    _run(totals, f"{out}/_checkpoint", handle, f"keyed-{fingerprint(out)}",
         output_mode="update")
    return table.read()


CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("n_ratings", T.LongType()),
])


def current_ratings_stream(spark: SparkSession, source_dir: str, films: DataFrame,
                           out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Current rating per (user_id, movie_id) kept up to date from the log:
    the latest epoch_s wins, ties to the larger rating_id, so a late record
    older than the kept one never replaces it; n_ratings counts the pair's
    distinct valid rating ids."""
    latest = F.max(F.struct("epoch_s", "rating_id", "rating")).alias("_l")
    table = _keyed_stream(
        spark, source_dir, films, out_dir, ["user_id", "movie_id"],
        [latest, F.count(F.lit(1)).alias("n_ratings")],
        T.StructType(CURRENT_SCHEMA.fields[:2] + [
            T.StructField("_l", T.StructType([T.StructField("epoch_s", T.LongType()),
                                              T.StructField("rating_id", T.LongType()),
                                              T.StructField("rating", T.DoubleType())])),
            T.StructField("n_ratings", T.LongType())]),
        files_per_batch)
    return table.select(F.col("_l.rating_id").alias("rating_id"), "user_id", "movie_id",
                        F.col("_l.rating").alias("rating"), F.col("_l.epoch_s").alias("epoch_s"),
                        "n_ratings")


def user_daily_counts_stream(spark: SparkSession, source_dir: str, films: DataFrame,
                             out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Valid ratings per user and UTC day (user_id, date, n, mean_rating).

    No watermark closes a day: a record loaded any time later still updates
    its day, and the per-(user, day) totals live in the state store."""
    schema = T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
    ])
    table = _keyed_stream(
        spark, source_dir, films, out_dir,
        ["user_id", utc_date(F.col("epoch_s")).alias("date")],
        [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")],
        schema, files_per_batch)
    return table.select("user_id", "date", "n",
                        (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def film_rating_stats_stream(spark: SparkSession, source_dir: str, films: DataFrame,
                             out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Running totals per film (movie_id, n, mean_rating, n_users,
    last_epoch_s).

    The stream keeps totals per (film, user); the per-film figures, distinct
    raters included, are a partial aggregation over that keyed table."""
    schema = T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("last_epoch_s", T.LongType()),
    ])
    table = _keyed_stream(
        spark, source_dir, films, out_dir, ["movie_id", "user_id"],
        [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
         F.max("epoch_s").alias("last_epoch_s")],
        schema, files_per_batch)
    return (table.groupBy("movie_id")
            .agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("_s"),
                 F.count(F.lit(1)).alias("n_users"), F.max("last_epoch_s").alias("last_epoch_s"))
            .select("movie_id", "n", (F.col("_s") / F.col("n")).alias("mean_rating"),
                    "n_users", "last_epoch_s"))
