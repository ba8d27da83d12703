"""A training corpus from raw documents: language, near copies, benchmark text, personal data, packing.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), docs being
what the stage before it kept, and all but the last return the columns of docs.
``run`` applies them to the documents table and returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.decontaminate import without_benchmark_text
from poolscope.llm.language import UNKNOWN, fit_languages, identify_languages
from poolscope.llm.near_duplicates import near_duplicates
from poolscope.llm.packing import pack_documents
from poolscope.llm.personal_data import redact_personal_data
from poolscope.session import run_folder
from poolscope.sources.tables import read_table

LEAST_SHARE = 0.5  # of a text's letters in languages of the corpus


def _plain_names(docs: DataFrame) -> DataFrame:
    """The same columns under names that no operator adds; only text keeps its own."""
    return docs.toDF(*[c if c == "text" else f"column_{k}" for k, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in known languages, one or several; what has no letters or an unknown script goes.

    Where no document names its language, none is known and all stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    named = identify_languages(_plain_names(docs), model)
    kept = named.where((F.col("lang_pred") != UNKNOWN) & (F.col("known_share") >= LEAST_SHARE))
    return kept.drop("lang_pred", "score", "known_share", "spans").toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    kept = near_duplicates(docs, shingle=5, percent=80).where("kept").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in a benchmark."""
    return without_benchmark_text(_plain_names(docs), read_table(spark, folder, "benchmark")).toDF(*docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind, and n_chars counted anew."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token sequences to train on; the tokenizer lies in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark text", no_benchmark_text),
    ("personal data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet before the next reads it."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
