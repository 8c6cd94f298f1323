"""Near duplicates by SimHash: 64-bit fingerprints that differ in three bits or fewer.

A fingerprint is a ring of eight segments of eight bits. If two of them differ in
at most three bits, then from some segment on every chain of consecutive segments
keeps to its share of that budget: k segments differ in at most 3k/8 bits. So the
first two segments of the chain are equal, and of the next three at most one
differs. Fingerprints are compared only if they agree in such bits, and only
pairs that keep to the budget along the whole chain are links.

Fingerprints that agree in some bits form a bucket. One of them, the hub, is
compared with all others. Where a bucket still holds several groups after that,
its fingerprints are compared with each other if they are few; else they form
smaller buckets that also agree in a quarter of the remaining bits. So copies
are never expanded into pairs, and no link is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.near_duplicates import merge_groups
from creditlake.llm.tables import small_side, stored
from creditlake.shipping import ship_package

SHINGLE_WORDS = 3
SEED = 42
BITS, SEGMENTS, DISTANCE = 64, 8, 3
SEGMENT_BITS = BITS // SEGMENTS
#: Fingerprints of a bucket that are compared with each other; larger buckets are divided.
SMALL_BUCKET = 16
#: How much of a text is cut into words at once.
PIECE_BYTES = 1 << 20

_WHITE = re.compile(rb"[ \t-\r]")
BUCKET = ["start", "mask", "part"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles: each bit is that of most of their hashes.

    Words stand between white space, with A-Z in lower case. A text of fewer
    words than a shingle is one shingle; without words it has fingerprint 0.
    """
    text = text.lower()
    ones, total, last, at = np.zeros(BITS, np.int64), 0, [], 0
    while at < len(text):
        gap = _WHITE.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = last + text[at:end].split()
        at, last = end, words[1 - shingle_words :] if shingle_words > 1 else []
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        ones += _set_bits(hashes)
        total += len(hashes)
    if not total and last:
        ones, total = _set_bits(np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], np.uint64)), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text"))
            prints = pa.array([fingerprint(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(read, T.StructType([texts.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def chain_starts() -> list[tuple[int, int]]:
    """Where a chain starts, and the bits in which fingerprints agree if they keep to its budget.

    Two segments are equal, and two of the next three.
    """
    segment = (1 << SEGMENT_BITS) - 1
    return [
        (start, _signed(sum(segment << (start + k) % SEGMENTS * SEGMENT_BITS for k in (0, 1, *others))))
        for start in range(SEGMENTS)
        for others in combinations((2, 3, 4), 2)
    ]


def finer_masks(mask: int) -> list[int]:
    """``mask`` with each quarter of the bits that it lacks: fingerprints three bits apart agree in one of them."""
    free = [k for k in range(BITS) if not mask >> k & 1]
    parts = np.array_split(free, DISTANCE + 1)
    return [_signed((mask % (1 << BITS)) | sum(1 << int(k) for k in part)) for part in parts if len(part)]


def within_budget(a: Column, b: Column, start: Column) -> Column:
    """Whether the chain of segments from ``start`` on keeps to the budget at every length."""
    apart, turn = a.bitwiseXOR(b), start * SEGMENT_BITS
    turned = F.call_function("shiftrightunsigned", apart, turn).bitwiseOR(F.call_function("shiftleft", apart, BITS - turn))
    kept = F.lit(True)
    for length in range(1, SEGMENTS + 1):
        chain = F.lit(_signed((1 << length * SEGMENT_BITS) - 1))
        kept = kept & (F.bit_count(turned.bitwiseAND(chain)) <= length * DISTANCE // SEGMENTS)
    return kept


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """The groups that fingerprints form through links: ``node`` (a fingerprint) and ``label``.

    ``prints`` has each ``fingerprint`` once, with the number of its ``copies``.
    """
    spark = prints.sparkSession
    labels = None
    masks = chain_starts()
    keys = F.explode(F.array(*(F.struct(F.lit(s).alias("start"), F.lit(m).cast("long").alias("mask")) for s, m in masks)))
    members = prints.select("fingerprint", "copies", keys.alias("key")).select("key.*", "fingerprint", "copies")
    while True:
        members = members.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        buckets = (
            members.groupBy(*BUCKET)
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("copies", "fingerprint"))["fingerprint"].alias("hub"))
            .where("n > 1")
        )
        members = stored(members.join(small_side(buckets), BUCKET), "bucket-members")
        if labels is None:
            # Only fingerprints that share a bucket can have links.
            shared = members.select(F.col("fingerprint").alias("node")).distinct()
            labels = stored(shared.withColumn("label", F.col("node")), "labels")
        if members.isEmpty():
            own = prints.select(F.col("fingerprint").alias("node")).join(labels, "node", "left")
            return own.select("node", F.coalesce("label", "node").alias("label"))
        labels = merge_groups(labels, links(members, "hub", "fingerprint"))
        members = members.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
        mixed = members.where("n > 2").groupBy(*BUCKET).agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b")
        members = stored(members.join(small_side(mixed.select(*BUCKET)), BUCKET), "mixed-buckets")
        few = members.where(F.col("n") <= SMALL_BUCKET)
        others = few.select(*BUCKET, F.col("fingerprint").alias("other"), F.col("label").alias("of_other"))
        labels = merge_groups(labels, links(few.join(others, BUCKET).where("label < of_other"), "fingerprint", "other"))
        masks = [(m, finer) for m in {m for _, m in masks} for finer in finer_masks(m)]
        finer = F.broadcast(spark.createDataFrame(masks, "mask long, finer long"))
        many = members.where(F.col("n") > SMALL_BUCKET).join(finer, "mask")
        members = many.select("start", F.col("finer").alias("mask"), "fingerprint", "copies").distinct()


def links(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Pairs of different fingerprints that are linked, as ``hub`` and ``node``."""
    near = (F.col(one) != F.col(other)) & within_budget(F.col(one), F.col(other), F.col("start"))
    return pairs.where(near).select(F.col(one).alias("hub"), F.col(other).alias("node")).distinct()


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """The fingerprint of each document and the group that it is linked to.

    Documents whose fingerprints differ in at most three bits are linked, and
    linked documents are in one group. ``documents`` needs ``doc_id`` and
    ``text``; other columns are ignored. A null text is an empty one; texts
    without words have fingerprint 0 and are linked like any other.

    Returns, for each row of ``documents``, ``doc_id``, ``fingerprint`` (a long)
    and ``component_id``, the smallest id of the group (null if none has one).
    Repeated rows count as documents of their own. An empty table gives an
    empty result.
    """
    prints = stored(document_fingerprints(documents), "document-fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "fingerprints")
    placed = distinct.join(link_fingerprints(distinct).withColumnRenamed("node", "fingerprint"), "fingerprint")
    groups = placed.groupBy("label").agg(F.min("least").alias("component_id"))
    by_print = placed.join(groups, "label").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
