"""Turn a folder of documents into a training mix, stage by stage.

Toxic documents go first, then all but one of each group of near-duplicates,
then passages that occur elsewhere, then documents with benchmark items. What
is left is mixed to the sources' target weights. Every stage is written as
Parquet before the next one reads it, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreef.llm.corpus import read
from clickreef.llm.decontamination import without_benchmark
from clickreef.llm.fair_mix import mix_documents
from clickreef.llm.gray_index import one_of_each_class
from clickreef.llm.repeated_passages import readable_rest
from clickreef.llm.toxic_spans import without_toxic
from clickreef.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return readable_rest(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` in ``folder``; stage results go to the shared checkpoint folder."""
    docs = read(spark, folder, "documents")
    target = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
