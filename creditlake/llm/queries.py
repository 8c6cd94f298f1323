"""The operations applied to the tables of a landing directory.

Each function takes ``(spark, landing_dir)`` and returns one row per document
or page, with the operation's result in plain columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import exact_duplicates as exact
from creditlake.llm import near_duplicates as near
from creditlake.llm import (
    decontamination, filter_audit, language_model, main_text, mixing, personal_data, quality, secret_scan, simhash,
    target_sampling, token_counts,
)
from creditlake.llm.spans import listed, of_kinds
from creditlake.sources.feeds import read_table


def exact_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact.exact_duplicates(read_table(spark, landing_dir, "documents"))


def document_secrets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Passwords, keys and tokens found in each document."""
    found = secret_scan.scan_secrets(read_table(spark, landing_dir, "documents"))
    by_pattern = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(of_kinds(F.col("spans"), (k,))).cast("long").alias(f"n_{k}") for k in by_pattern),
        F.sha2(listed(of_kinds(F.col("spans"), by_pattern)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The article text of every web page."""
    text = main_text.extract_main_text(read_table(spark, landing_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, landing_dir, "documents")
    labels = read_table(spark, landing_dir, "labels").where(~held_out(3)).selectExpr("doc_id", "quality as label")
    return quality.score_quality(documents, labels).select(
        "doc_id",
        held_out(3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def held_out(parts: int) -> Column:
    """Whether a document is kept out of learning: one in ``parts``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1, F.lit(False))


def source_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixing.mix_sources(read_table(spark, landing_dir, "documents"))
    return mixing.words_taken(mixed).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much of each document repeats benchmark texts, and which."""
    found = decontamination.find_benchmark(
        read_table(spark, landing_dir, "documents"), read_table(spark, landing_dir, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, landing_dir: str, model_path: str | None = None) -> DataFrame:
    """The number of unigram tokens of each document.

    ``model_path`` is a SentencePiece model; by default the one in the folder
    that ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, landing_dir, "documents"), token_counts.unigram_vocabulary(path))


def near_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classes of documents that nearly repeat each other."""
    return near.near_duplicates(read_table(spark, landing_dir, "documents"))


def document_personal_data(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Email addresses, IP addresses, card and phone numbers found in each document."""
    found = personal_data.find_personal_data(read_table(spark, landing_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(F.col("base"), (k,))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def text_probability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How probable a language model finds each document, learnt from four fifths of them."""
    return language_model.score_texts(read_table(spark, landing_dir, "documents"), held_out(5))


def fingerprint_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The SimHash of each document, and the documents that it is linked to through similar ones."""
    found = simhash.similar_fingerprints(read_table(spark, landing_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def filter_interactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    labels = read_table(spark, landing_dir, "labels")
    return filter_audit.audit_filters(
        read_table(spark, landing_dir, "documents"),
        filter_audit.text_filters(F.col("text")),
        {"good_lost": labels.where("quality = 1"), "toxic_lost": labels.where("toxic = 1")},
        repeats="E",
    )


def benchmark_like_sample(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = target_sampling.sample_like(
        read_table(spark, landing_dir, "documents"), read_table(spark, landing_dir, "benchmark")
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
