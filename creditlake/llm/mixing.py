"""Mixing sources to target weights in blocks of fixed length.

The words of each source, documents in a pseudorandom order, are packed into
blocks. The mix is a row of slots, cut into output shards; how many slots of a
shard each source fills is drawn at random. The row of slots is first cut into
long stretches that hold the sources in proportion. Within a stretch the draw is
a multinomial one given its totals, made by halving the stretch again and again,
so every shard finds its own counts and offsets without the others and the
totals come out exactly. A source's slots take its blocks in an order of their own in each
pass, by a pseudorandom permutation of block numbers, and the slots are joined
to the documents by block number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.tables import stored
from creditlake.llm.words import mix
from creditlake.shipping import ship_package

WORDS = r"[^ \t-\r]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: The most often that a source may be repeated.
MOST_PASSES = 3
BLOCK_WORDS = 256
SHARD_SLOTS = 1024
ORDER_BUCKET_ROWS = 10_000
SEED = 7
#: Shards of a stretch: about 130 billion words, as many slots as numpy draws from exactly.
STRETCH_SHARDS = 1 << 19

SLOTS = "shard long, position int, source_at int, block long, words int"


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Words to take from each source: all words shared by weight, none above ``most`` times its size."""
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        total = sum(weights[k] for k in open_sources)
        full = {k for k in open_sources if left * weights[k] / total > most * sizes[k]}
        for k in full or open_sources:
            targets[k] = float(most * sizes[k]) if full else left * weights[k] / total
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_sources -= full
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index in a pseudorandom permutation of ``range(size)``."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % (1 << 62))) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


@dataclass
class SourcePlan:
    """How often a source's words are taken: whole passes over its blocks and part of one more."""

    words: int
    target: int

    @property
    def blocks(self) -> int:
        return -(-self.words // BLOCK_WORDS)

    @property
    def slots(self) -> int:
        passes, rest = divmod(self.target, self.words) if self.words else (0, 0)
        return passes * self.blocks + -(-rest // BLOCK_WORDS)

    def blocks_of(self, slots: np.ndarray, key: int) -> tuple[np.ndarray, np.ndarray]:
        """Block number and words taken for each of the source's slots.

        The last block may be short; it ends every pass. The last slot takes
        what is left of the target.
        """
        passes, at = np.divmod(slots, self.blocks)
        whole = self.words // BLOCK_WORDS
        block = at.copy()
        for turn in np.unique(passes):
            own = (passes == turn) & (at < whole)
            block[own] = permuted(at[own], whole, key * 1_000_003 + int(turn))
        words = np.minimum(BLOCK_WORDS, self.words - block * BLOCK_WORDS)
        rest = self.target % self.words
        last = (slots == self.slots - 1) & (rest > 0)
        return block, np.where(last, rest - at * BLOCK_WORDS, words)


def proportional_stretches(totals: list[int], slots: int) -> np.ndarray:
    """How many of every ``slots`` slots each source fills: a row for each stretch, the last one shorter.

    Each stretch takes its share of what is left of every source; the largest
    fractions are rounded up.
    """
    left, rows = list(totals), []
    while rest := sum(left):
        size = min(slots, rest)
        row = [n * size // rest for n in left]
        by_fraction = sorted(range(len(left)), key=lambda k: (-(left[k] * size % rest), k))
        for k in by_fraction[: size - sum(row)]:
            row[k] += 1
        rows.append(row)
        left = [n - taken for n, taken in zip(left, row)]
    return np.array(rows, np.int64).reshape(len(rows), len(totals))


def shard_counts(shard: int, stretches: np.ndarray, stretch_shards: int = STRETCH_SHARDS) -> tuple[np.ndarray, np.ndarray]:
    """The slots that each source fills in one shard, and in all shards before it."""
    stretch = shard // stretch_shards
    counts, before = stretches[stretch], stretches[:stretch].sum(axis=0)
    first = stretch * stretch_shards
    last = first + -(-int(counts.sum()) // SHARD_SLOTS)
    while last - first > 1:
        middle = (first + last) // 2
        random = np.random.default_rng([SEED, first, last])
        left = random.multivariate_hypergeometric(counts, (middle - first) * SHARD_SLOTS, method="marginals")
        if shard < middle:
            last, counts = middle, left
        else:
            first, counts, before = middle, counts - left, before + left
    return counts, before


def document_words(documents: DataFrame) -> DataFrame:
    """Every document's ``row``, ``doc_id``, ``source`` and ``size`` in words, and where its words begin in its source.

    Documents stand in a pseudorandom order within their source. Running sums
    go over buckets of rows, so that no task sees a whole source.
    """
    sized = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(SEED), "doc_id").alias("place"),
        ),
        "document-sizes",
    )
    buckets = max(64, sized.count() // ORDER_BUCKET_ROWS)
    sized = sized.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    before = (
        sized.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .selectExpr(
            "source as in_source", "bucket as in_bucket",
            "sum(words) over (partition by source order by bucket) - words as words_before",
        )
    )
    return sized.join(
        before, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket"))
    ).selectExpr(
        "row", "doc_id", "source", "size",
        "words_before + sum(size) over (partition by source, bucket order by place, row) - size as first_word",
    )


@dataclass
class Mix:
    """``documents``: sizes, sources and targets. ``pieces``: the mix, each slot's parts of documents in order."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> Mix:
    """A mix of as many words as ``documents`` has, its sources sharing by weight.

    Sources in code point order, null last, get ``weights`` in turn. No source
    is repeated more than ``MOST_PASSES`` times; what that leaves goes to the
    others. ``pieces`` has ``shard``, ``position``, ``row`` and the words
    ``from_word`` to ``to_word`` of that document (end exclusive). Documents
    without words have no pieces, and repeated rows count one by one. The
    same documents give the same mix.

    The driver holds one total for each source.
    """
    spark = documents.sparkSession
    ship_package(spark)
    words = stored(document_words(documents), "document-places")
    totals = {r["source"]: r["words"] for r in words.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in sources]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sources))])
    plans = [SourcePlan(size, round(target)) for size, target in zip(sizes, targets)]
    stretches = proportional_stretches([p.slots for p in plans], STRETCH_SHARDS * SHARD_SLOTS)
    shards = -(-int(stretches.sum()) // SHARD_SLOTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts, before = shard_counts(shard, stretches)
                parts = [
                    (np.full(n, k), *plans[k].blocks_of(start + np.arange(n), k))
                    for k, (n, start) in enumerate(zip(counts.tolist(), before.tolist()))
                    if n
                ]
                source, block, taken = (np.concatenate(column) for column in zip(*parts))
                position = np.random.default_rng([SEED, shards, shard]).permutation(len(source))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(source), shard)), pa.array(position, pa.int32()),
                        pa.array(source, pa.int32()), pa.array(block), pa.array(taken, pa.int32()),
                    ],
                    ["shard", "position", "source_at", "block", "words"],
                )

    # Stored, so that the join below knows how many slots there are and broadcasts only a small table.
    filled = stored(spark.range(shards).mapInArrow(fill, SLOTS), "mix-slots")
    listed = spark.createDataFrame(
        [(k, s, sizes[k], targets[k]) for k, s in enumerate(sources)],
        "source_at int, named string, source_size long, target double",
    )
    placed = words.join(F.broadcast(listed), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    blocks = F.explode(F.expr(f"sequence(first_word div {BLOCK_WORDS}, (first_word + size - 1) div {BLOCK_WORDS})"))
    parts = placed.where("size > 0").select("row", "source_at", "first_word", "size", blocks.alias("block"))
    start = F.col("block") * BLOCK_WORDS
    pieces = parts.join(filled, ["source_at", "block"]).select(
        "shard", "position", "row",
        F.greatest(start - F.col("first_word"), F.lit(0)).alias("from_word"),
        F.least(start + F.col("words") - F.col("first_word"), F.col("size")).alias("to_word"),
    )
    return Mix(placed.drop("first_word", "source_at"), pieces.where("to_word > from_word"))


def words_taken(mixed: Mix) -> DataFrame:
    """Each document with the number of its words that the mix takes, repeats counted, as ``taken``."""
    taken = mixed.pieces.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return mixed.documents.join(taken, "row", "left").fillna(0, ["taken"])
