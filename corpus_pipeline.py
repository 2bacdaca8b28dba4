"""Turning a table of documents into packed training sequences.

The stages run one after the other. Each is written as Parquet under the shared
working folder and read again by the next, so a lost executor costs at most part
of one stage.

Repeated rows count as documents of their own until a deduplication keeps one of
them. Columns other than ``doc_id``, ``text`` and ``lang`` are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from tidemark.llm.vocabulary import tokenizer_path
from tidemark.sources.tables import new_run_dir, table_scan


#: Texts that are handed to Python at a time; some are very long, and a task holds a whole batch.
BATCH_TEXTS = 1000


def _bound_resources(spark: SparkSession) -> None:
    """Bound what Python workers hold and what shuffles leave on disk.

    All results are written as tables, so the shuffle files of a written table are
    no longer needed. The settings stay with the session, as stages run when they
    are written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told: NULL texts and texts without a letter go.

    Where no document has a language label, all with a letter stay.
    """
    _bound_resources(spark)
    return language_id.drop_undetermined(docs)


def keep_different(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; NULL and empty texts are equal."""
    _bound_resources(spark)
    return exact_dedup.drop_copies(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Texts without any word resemble nothing and all stay.
    """
    _bound_resources(spark)
    return near_dedup.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; NULL and empty texts contain none."""
    _bound_resources(spark)
    return decontamination.drop_leaks(docs, table_scan(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids and places in the sequences.

    A NULL or empty text is a piece of its end mark alone.
    """
    _bound_resources(spark)
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", keep_different),
    ("near deduplication", keep_one_of_each_class),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``; returns the packed pieces."""
    docs, path = table_scan(spark, source_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
