"""Joins that bring findings back to the documents they are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.common import broadcast_if_small

# Stands for a missing document id in keys.
NO_ID = -(1 << 63)


def id_key() -> Column:
    return F.coalesce("doc_id", F.lit(NO_ID))


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """(doc_id, text_key, text, ...); text_key tells apart rows that share an id."""
    return docs.select(id_key().alias("doc_id"), F.xxhash64("text").alias("text_key"), "text", *more)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column."""
    taken = {x.lower() for x in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def attach(docs: DataFrame, found: DataFrame, value: str, name: str) -> DataFrame:
    """All rows and columns of ``docs``, and ``value`` of ``found`` (doc_id,
    text_key, value; one row a key) as ``name``, null where nothing was found.

    Only documents with findings are moved to meet them, as long as the list of
    their ids is small enough to be sent to every task."""
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col(value).alias("_value"))
    ids = broadcast_if_small(found.select(F.col("_id").alias("_hit")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), id_key().alias("_at"),
                       F.xxhash64("text").alias("_text_key"))
    hit = rows.join(ids, F.col("_at") == F.col("_hit"), "left_semi")
    clean = rows.join(ids, F.col("_at") == F.col("_hit"), "left_anti")
    met = hit.join(found, (F.col("_at") == F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    kind = found.schema["_value"].dataType
    return (met.select("row", "_value").unionByName(clean.select("row", F.lit(None).cast(kind).alias("_value")))
            .select("row.*", F.col("_value").alias(name)))
