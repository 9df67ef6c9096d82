"""Quality rules: repetition inside a text, and lines that many documents of a
host share. All of it is built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.rows import attach, free_name, id_key
from reelstats.sources.stages import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_RUN = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is boilerplate in more different texts of one host than this.
MAX_DOCUMENTS = 20
# A document is depleted when boilerplate lines hold more of its words than this.
MAX_REMOVED_PERCENT = 70


def _pairs(column: str, step: int) -> Column:
    """Each element hashed with the one ``step`` places on."""
    values = F.col(column)
    count = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, 1, count), F.slice(values, step + 1, count), lambda a, b: F.xxhash64(a, b))


def _covered(column: str) -> Column:
    """Words in runs that occur at least twice, from the hashes of all runs."""
    return F.expr(f"""
        CASE WHEN size(array_distinct({column})) < size({column}) THEN
          aggregate(array(sort_array(transform({column}, (h, i) -> struct(h, i)))), 0L, (none, s) ->
            aggregate(array(sort_array(array_distinct(flatten(zip_with(
                slice(s, 1, size(s) - 1), slice(s, 2, size(s) - 1),
                (a, b) -> IF(a.h = b.h, array(a.i, b.i), array())))))), 0L, (nil, p) ->
              aggregate(zip_with(slice(p, 1, size(p) - 1), slice(p, 2, size(p) - 1), (a, b) -> least({_RUN}, b - a)),
                        {_RUN}L, (total, n) -> total + n)))
        ELSE 0L END""")


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, numbers, and white space around it."""
    return F.xxhash64(F.regexp_replace(F.trim(F.lower(line)), "[0-9]+", "0"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE, -1), "")


def text_metrics(docs: DataFrame) -> DataFrame:
    """(doc_id, host, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, keyed_lines) for each row; keyed_lines holds
    (line, words) of each line with a word. A null text counts as empty, a null
    source as a host of its own."""
    text = F.coalesce("text", F.lit(""))
    step = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("text_key"),
                       text.alias("text"))
    step = step.select("*", _words(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n", -1), lambda x: x.rlike(_WORD)).alias("lines"))
    keyed_lines = F.transform("lines", lambda x: F.struct(line_key(x).alias("line"), F.size(_words(x)).alias("words")))
    step = step.select("doc_id", "host", "text_key", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       keyed_lines.alias("keyed_lines"), F.transform("words", lambda x: F.xxhash64(x)).alias("runs"))
    span = 1
    while span < _RUN:
        step = step.withColumn("runs", _pairs("runs", span))
        span *= 2
    step = step.withColumn("n_repeat_words", _covered("runs")).drop("runs")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return step.withColumn("base_failed", failed)


def common_lines(lines: DataFrame) -> DataFrame:
    """(host, line) of the lines in more than ``MAX_DOCUMENTS`` different texts of
    a host. Exact copies of a text count once, so they don't condemn each other."""
    return (lines.select("host", "line", "text_key").distinct().groupBy("host", "line")
            .agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > MAX_DOCUMENTS).select("host", "line"))


def _judged(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Metrics of each row, and (doc_id, text_key, host, n_common_words, common)
    of each text with boilerplate lines."""
    metrics = materialize(text_metrics(docs), "metrics")
    lines = (metrics.select(id_key().alias("doc_id"), "text_key", "host", "keyed_lines")
             .dropDuplicates(["doc_id", "text_key", "host"])
             .select("doc_id", "text_key", "host", F.inline("keyed_lines")))
    common = materialize(common_lines(lines), "common")
    found = materialize(lines.join(common, ["host", "line"]).groupBy("doc_id", "text_key", "host")
                        .agg(F.sum("words").alias("n_common_words"), F.collect_set("line").alias("common")), "found")
    return metrics.drop("keyed_lines"), found


def quality_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_common_words, kept, text_key) for each row of ``docs``.

    kept is false for a text with too few words or too much repetition, and for
    one that boilerplate lines of its host make up for the most part. Equal rows
    get the same result."""
    metrics, found = _judged(docs)
    return _verdicts(metrics, found).drop("host", "common")


def _verdicts(metrics: DataFrame, found: DataFrame) -> DataFrame:
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("host").alias("_host"),
                         "n_common_words", "common")
    same = (id_key() == F.col("_id")) & (F.col("text_key") == F.col("_key")) & (F.col("host") == F.col("_host"))
    depleted = 100 * F.col("n_common_words") > MAX_REMOVED_PERCENT * F.col("n_words")
    return (metrics.join(found, same, "left").fillna(0, ["n_common_words"]).drop("_id", "_key", "_host")
            .withColumn("kept", ~F.col("base_failed") & ~depleted))


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, and without the
    boilerplate lines of the others; ``n_chars``, where there is one, follows.

    Rows that are equal in id and text but not in source go if one of them does."""
    verdicts = _verdicts(*_judged(docs)).where("NOT kept OR common IS NOT NULL")
    found = materialize(verdicts.groupBy(id_key().alias("doc_id"), "text_key").agg(F.struct(
        F.bool_and("kept").alias("kept"), F.flatten(F.collect_set("common")).alias("common")).alias("verdict")), "verdicts")
    name = free_name(docs, "verdict")
    rows = attach(docs, found, "verdict", name).where(F.coalesce(F.col(f"{name}.kept"), F.lit(True)))
    changed = F.size(f"{name}.common") > 0
    lines = F.filter(F.split("text", "\n", -1),
                     lambda x: ~x.rlike(_WORD) | ~F.array_contains(F.col(f"{name}.common"), line_key(x)))
    rows = rows.withColumn("text", F.when(changed, F.array_join(lines, "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(changed, size).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)
