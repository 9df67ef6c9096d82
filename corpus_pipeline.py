"""A corpus for training a language model, from raw documents to packed sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and works on
all documents that the step before it kept; all but the last return the columns of
``docs``. ``run`` writes the result of each step as a table in the shared checkpoint
folder, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import language, line_rules, near_copies, packing, repeats
from reelstats.llm.queries import WINDOW, tokenizer_file
from reelstats.llm.rows import free_name
from reelstats.sources.stages import materialize

END_ID = 1
LEARNED = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines."""
    return line_rules.clean_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled documents teach; fill
    in ``lang`` where it is missing. A document goes if less than ``LEARNED`` of its
    words' affixes and letter groups occur in those languages, so text that switches
    between them stays. All stay if no document has both a text and a language."""
    model = language.train(language.training_lines(docs))
    if model is None:
        return docs
    name = free_name(docs, "language")
    return (language.with_language(docs, model, name).where(F.col(f"{name}.learned") >= LEARNED)
            .withColumn("lang", F.coalesce("lang", F.col(f"{name}.lang"))).select(*docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once."""
    return repeats.remove_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of one length."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, WINDOW)


STAGES = [
    ("quality rules", quality_rules),
    ("language", language_id),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
