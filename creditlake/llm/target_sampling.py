"""Sampling the documents of a corpus that resemble a target text collection.

Every run of consecutive words is hashed to a bucket. A bucket's gain says how
much more frequent it is in the target than in the corpus, and a document weighs
as much as its words gain on average. With noise added to the weights, taking
the highest scores draws documents without replacement, in proportion to their
weights.

Words are found and counted by Arrow kernels on batches of texts; runs of words
are shifted dictionary indices, so each different run is hashed only once a batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.tables import small_side, stored, summed
from creditlake.llm.words import text_blocks
from creditlake.shipping import ship_package

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
SHARE = (10, 100)
SEED = 2024
#: Everything in ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_BYTES = 4 << 20


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and the text and the bucket of every run of up to ``longest`` words."""
    # In lower case first: after a cast, that kernel reads a slice from the wrong place.
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")).cast(pa.large_string()), BETWEEN_WORDS)
    words, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    words, row = words.filter(real).dictionary_encode(), row.filter(real).to_numpy()
    known = words.dictionary.cast(pa.large_binary()).to_pylist()
    index = words.indices.to_numpy().astype(np.int64)
    runs, names, rows, found = index, known, [], []
    for length in range(1, longest + 1):
        start = np.arange(len(index) - length + 1 if len(index) >= length else 0)
        start = start[row[start] == row[start + length - 1]]
        if length > 1:
            different, runs_of = np.unique(runs[start] * len(known) + index[start + length - 1], return_inverse=True)
            names = [names[k // len(known)] + b" " + known[k % len(known)] for k in different.tolist()]
            runs = np.zeros(len(index), np.int64)
            runs[start] = runs_of
        of_run = np.array([zlib.crc32(name) % buckets for name in names], np.int64)
        rows.append(row[start])
        found.append(of_run[runs[start]])
    return np.bincount(row, minlength=len(texts)), np.concatenate(rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets)
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                _, _, found = run_buckets(batch.column("text").slice(block.first, block.size), longest, buckets)
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    ship_package(texts.sparkSession)
    return summed(texts.select("text").mapInArrow(count, "counts binary"), (buckets,))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, rounded down."""
    more = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's runs rounded down."""
    table = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                texts = batch.column("text").slice(block.first, block.size)
                words, row, found = run_buckets(texts, longest, len(table.value))
                order = np.argsort(row, kind="stable")
                sums = np.concatenate([[0], np.cumsum(table.value[found[order]])])
                n = np.bincount(row, minlength=block.size)
                ends = np.cumsum(n)
                weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
                columns = [batch.column("doc_id").slice(block.first, block.size), *(pa.array(x, pa.int64()) for x in (words, n, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(
        weigh, T.StructType([texts.schema["doc_id"], *T._parse_datatype_string("n_words long, n_features long, weight long")])
    )


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw_highest(scored: DataFrame, least_words: int, share: tuple[int, int]) -> DataFrame:
    """``scored`` with the ``rank`` of the rows drawn: the highest scores, the smaller id first among equals.

    Scores are whole numbers within some ten thousands, so counts by score give
    every score's first rank, and only rows of one score are sorted together.
    """
    fit = F.col("n_words") >= least_words
    by_score = scored.where(fit).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    places = by_score.select(
        "score",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(everything) * share[0] / share[1]).alias("drawn"),
    ).where("before < drawn")
    placed = scored.withColumn("fit", fit).join(small_side(places.withColumn("fit", F.lit(True))), ["fit", "score"], "left")
    own = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    chosen = placed.where("before is not null").withColumn("rank", F.col("before") + F.row_number().over(own))
    return (
        chosen.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
        .unionByName(placed.where("before is null").withColumn("rank", F.lit(None).cast("long")))
        .select(*scored.columns, "rank")
    )


def sample_like(
    documents: DataFrame,
    target: DataFrame,
    share: tuple[int, int] = SHARE,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draws the ``share`` (a fraction) of the documents that are most like ``target``, with chance.

    Only documents of at least ``least_words`` words are counted and drawn.
    Features are all runs of up to ``longest`` words, letters and digits only,
    A-Z in lower case. Returns, for each row of ``documents``, ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise) and
    ``rank`` (1 for the highest score drawn, null if not drawn).

    ``documents`` needs ``doc_id`` and ``text``, ``target`` only ``text``; other
    columns are ignored. A null text has no words and weight 0. Rows that repeat
    an id have the same noise. An empty table gives an empty result; with an
    empty target, documents of frequent words weigh less.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = document_weights(documents, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    return draw_highest(stored(scored, "document-scores"), least_words, share)
