"""Preparing a document corpus for training a language model.

The stages run one after the other, each on everything that the one before kept:
documents of low quality go, then exact and near copies, then documents that
repeat benchmark texts; what remains is mixed by source.

    spark-submit corpus_pipeline.py LANDING_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.decontamination import find_benchmark
from creditlake.llm.exact_duplicates import exact_duplicates
from creditlake.llm.mixing import mix_sources, words_taken
from creditlake.llm.near_duplicates import near_duplicates
from creditlake.llm.quality import keep_good
from creditlake.llm.queries import held_out
from creditlake.llm.tables import small_side, stored
from creditlake.sources.feeds import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without an id stay."""
    return docs.join(small_side(ids.select("doc_id").where("doc_id is not null").distinct()), "doc_id", "left_anti").select(
        docs.columns
    )


def good_quality(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, landing_dir, "labels").where(~held_out(3))
    return keep_good(docs, labels.selectExpr("doc_id", "quality as label"))


def first_of_equal_texts(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """One document of each text."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def first_of_similar_texts(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Documents that repeat no benchmark text."""
    found = find_benchmark(docs, read_table(spark, landing_dir, "benchmark"))
    return without(docs, found.where("size(spans) > 0"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    taken = words_taken(mix_sources(docs))
    return taken.select("doc_id", "source", "size", "source_size", "target", "taken")


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", first_of_equal_texts),
    ("near_duplicates", first_of_similar_texts),
    ("decontamination", without_benchmark),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a landing directory; each result is written and read back."""
    docs = read_table(spark, landing_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, landing_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).groupBy("source").agg(
        F.sum("taken").alias("words")
    ).orderBy("source").show(1000)
