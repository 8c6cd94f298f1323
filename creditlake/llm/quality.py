"""A quality classifier on document statistics.

Statistics of a text's characters and words go through random Fourier features,
which stand in for a Gaussian kernel, into a ridge regression. Its normal
equations are sums over rows, so each partition sends one small matrix. They
are kept for several folds: every labelled row is then scored by a fit that
didn't see it, and an isotonic step turns those scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.tables import stored, summed
from creditlake.llm.words import TOKEN_BYTES, TextBlock, find_words, text_blocks
from creditlake.shipping import ship_package

#: Bytes counted together, as shares of a text.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~[]()\"'",
    "line": b"\n",
}
STATISTICS = [*BYTE_CLASSES, "words", "word_length", "repeated", "distinct", "bare"]
FEATURES = 256
KERNEL_WIDTH = 2.5
RIDGE = 1e-2
FOLDS = 5
SCORE_BINS = 400
SEED = 20

_LETTERS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def block_statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a block; an empty text has zeros."""
    size = np.maximum(np.diff(block.offsets), 1)

    def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])

    columns = []
    for members in BYTE_CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(np.sqrt(per_text(table[block.data], block.offsets) / size))
    words = find_words(block, TOKEN_BYTES)
    count = np.diff(words.offsets)
    n = np.maximum(count, 1)
    repeated = np.zeros(len(words.hashes), bool)
    repeated[1:] = words.hashes[1:] == words.hashes[:-1]
    repeated[words.offsets[:-1][count > 0]] = False
    keys = np.sort((words.rows.astype(np.uint64) << np.uint64(36)) | (words.hashes >> np.uint64(28)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    bare = (words.ends - words.starts == 1) & ~_LETTERS[block.data[words.starts]]
    columns += [
        np.log1p(count) / 4,
        np.log1p(per_text(words.ends - words.starts, words.offsets) / n),
        per_text(repeated, words.offsets) / n,
        per_text(new, words.offsets) / n,
        per_text(bare, words.offsets) / n,
    ]
    return np.stack(columns, axis=1)


def batch_statistics(texts: pa.Array) -> np.ndarray:
    parts = [block_statistics(block) for block in text_blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch_statistics(batch.column("text"))
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), values.cast(pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    out = T.StructType([texts.schema["doc_id"], T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return texts.mapInArrow(measure, out)


@dataclass
class Fourier:
    """Random features of standardised statistics; their products approximate a Gaussian kernel."""

    means: np.ndarray
    scales: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(SEED)
        directions = draw.normal(size=(len(self.means), FEATURES)) / KERNEL_WIDTH
        phases = draw.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((statistics - self.means) / self.scales, -5, 5)
        features = np.cos(z @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.concatenate([features, np.ones((len(z), 1))], axis=1)


@dataclass
class QualityModel:
    """Scores statistics as the probability of good quality."""

    fourier: Fourier
    weights: np.ndarray
    levels: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if not len(statistics):
            return np.zeros(0)
        return self.levels[score_bin(self.fourier(statistics) @ self.weights)]


def score_bin(raw: np.ndarray) -> np.ndarray:
    """The bin of a regression score; scores run from about 0 to 1."""
    return np.clip(((raw + 0.5) / 2 * SCORE_BINS).astype(int), 0, SCORE_BINS - 1)


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The rising steps closest to the share of positives in each bin; one extra of each class is spread over all."""
    prior = (positives.sum() + 1) / (counts.sum() + 2)
    pooled: list[list[float]] = []
    for n, p in zip(counts + 1e-3, positives + 1e-3 * prior):
        pooled.append([n, p, 1])
        while len(pooled) > 1 and pooled[-2][1] * pooled[-1][0] >= pooled[-1][1] * pooled[-2][0]:
            last = pooled.pop()
            pooled[-1] = [a + b for a, b in zip(pooled[-1], last)]
    return np.concatenate([np.full(int(width), p / n) for n, p, width in pooled])


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
    return statistics, batch.column("label").to_numpy().astype(float), batch.column("fold").to_numpy()


def _summed(rows: DataFrame, of_batch, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of an array computed from each, combined on the executors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += of_batch(*_columns(batch))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return summed(rows.mapInArrow(partial, "sums binary"), shape)


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the classifier on all rows of ``statistics`` that have a label.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); other values and nulls
    are no labels. Without any labels every document scores one half.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double")).distinct()
    rows = stored(
        statistics.join(labels, "doc_id").select(
            "statistics", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
        ),
        "labelled-statistics",
    )
    moments = rows.select(F.posexplode("statistics").alias("at", "value")).groupBy("at").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("scale")
    )
    at = {r["at"]: (r["mean"], max(r["scale"], 1e-3)) for r in moments.collect()}
    size = FEATURES + 1
    if not at:
        fourier = Fourier(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
        return QualityModel(fourier, np.zeros(size), np.full(SCORE_BINS, 0.5))
    fourier = Fourier(*np.array([at[k] for k in range(len(STATISTICS))]).T)

    def equations(stats: np.ndarray, label: np.ndarray, fold: np.ndarray) -> np.ndarray:
        x, out = fourier(stats), np.zeros((FOLDS, size, size + 1))
        for k in range(FOLDS):
            own = x[fold == k]
            out[k] = own.T @ np.column_stack([own, label[fold == k]])
        return out

    sums = _summed(rows, equations, (FOLDS, size, size + 1))

    def solve(part: np.ndarray) -> np.ndarray:
        return np.linalg.solve(part[:, :-1] + RIDGE * np.eye(size), part[:, -1])

    unseen = np.stack([solve(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])

    def histogram(stats: np.ndarray, label: np.ndarray, fold: np.ndarray) -> np.ndarray:
        bins = score_bin((fourier(stats) * unseen[fold]).sum(axis=1))
        return np.stack([np.bincount(bins, w, SCORE_BINS) for w in (np.ones(len(bins)), label)])

    return QualityModel(fourier, solve(sums.sum(axis=0)), isotonic(*_summed(rows, histogram, (2, SCORE_BINS))))


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from stored statistics."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"]
            )

    out = T.StructType([statistics.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return statistics.mapInArrow(score, out)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of every document: ``doc_id`` and ``score`` between 0 and 1.

    The classifier learns from the documents that ``labels`` (``doc_id``,
    ``label``) covers; only the text counts. A null text is an empty one, and
    empty texts are scored like others. Repeated rows get the same score, and
    other columns are ignored.
    """
    statistics = stored(document_statistics(documents), "document-statistics")
    return score_statistics(statistics, fit_quality(statistics, labels))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score at least ``least``, with all their columns, without a shuffle."""
    model = fit_quality(document_statistics(documents), labels)
    at = documents.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch_statistics(batch.column(at))) >= least))

    return documents.mapInArrow(good, documents.schema)
