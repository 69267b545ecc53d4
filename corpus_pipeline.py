"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before it left, written as
Parquet and read again, so a failed run can go on from the last stage
written. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm import contamination, language, mixing, queries, simhash
from admart.runtime import shared_dir

#: Words that the token stage remembers: fewer than on its own, because its workers share executors with what earlier stages hold.
KNOWN_WORDS = 200_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return contamination.without_items(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort all documents so that sources follow each other at their target weights."""
    return mixing.mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all documents into token files in the order of the files they are read from, which is that of the mix.

    Documents that do not come straight from files are taken by ``doc_id``.
    """
    try:
        docs = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        order = ["_file", "_row"]
    except AnalysisException:
        order = ["doc_id"]
    return queries.token_index(spark, docs, order=order, known_words=KNOWN_WORDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; the stages' tables go to a new folder below the shared one."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
