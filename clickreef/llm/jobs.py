"""The training-data operators applied to a folder of tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickreef.llm import chat_snapshots, decontamination, fair_mix, gray_index, language_codes, lattice_lm, main_text, neighbour_graph, quality_votes, repeated_passages, toxic_spans
from clickreef.llm.corpus import read


def render_maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    return chat_snapshots.maximal_conversations(read(spark, folder, "conversations"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxic_spans.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces come from the vocabulary ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_lm.score_texts(read(spark, folder, "documents"), pieces)


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return neighbour_graph.link_embeddings(read(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_passages.removal_report(read(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language_codes.identify_languages(read(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality_votes.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    return gray_index.simhash_classes(read(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    return fair_mix.mixed_sizes(read(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    return main_text.main_text(read(spark, folder, "pages"))
