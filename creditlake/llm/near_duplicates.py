"""Near duplicates: documents whose five-word shingles overlap by four fifths.

Shingles are counted, so a text is a multiset. Its BagMinHash signature is cut
into bands; texts that agree in a band are candidates, and the overlap of their
shingle multisets decides.

Texts with the same shingles count as one from the start. In every bucket of
candidates one text, the hub, is compared with all others, which costs one
comparison per text however many copies there are. What two other texts of the
bucket can share follows from that: beyond what each shares with the hub, only
shingles that both have and the hub lacks. Each text needs a certain number of
those to be similar to any other, so one of its rarest must be common to both.
Texts that meet in such a rare shingle are compared, and if many do, they form
a bucket of their own with a new hub. So no link between candidates is lost,
and no group is expanded into pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.bag_signatures import bag_signatures
from creditlake.llm.tables import small_side, stored
from creditlake.llm.words import ALNUM_BYTES, TextBlock, find_words, mix, shingle_hashes, text_blocks
from creditlake.shipping import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares a band with a probability of 0.99997.
BANDS, BAND_PLACES = 26, 5
#: Texts of a bucket that are compared with each other; larger buckets have hubs.
SMALL_BUCKET = 16

_KEY_BITS = np.uint64(44)


@dataclass
class TextBags:
    """The shingle multisets of a block's texts.

    Texts with equal multisets have the same ``node``. Texts without words have
    no shingles; their node comes from their bytes. ``keys`` are the sorted
    shingles, led by the number of their text.
    """

    node: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> TextBags:
        hashes, offsets = shingle_hashes(find_words(block, ALNUM_BYTES), SHINGLE_WORDS)
        size = np.diff(offsets)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(11)), dtype=np.uint64)])
        node = mix(sums[offsets[1:]] - sums[offsets[:-1]] + size.astype(np.uint64))
        for k in np.flatnonzero(size == 0).tolist():
            raw = block.data[block.offsets[k] : block.offsets[k + 1]].tobytes()
            node[k] = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little")
        rows = np.repeat(np.arange(block.size, dtype=np.uint64), size)
        return cls(node.view(np.int64), offsets, np.sort((rows << _KEY_BITS) | (hashes >> (np.uint64(64) - _KEY_BITS))))

    def bands(self) -> np.ndarray:
        """The band keys of each text's signature."""
        count, keys = len(self.node), self.keys
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        weights = np.diff(np.append(first, len(keys))).astype(float)
        elements = keys[first] & ((np.uint64(1) << _KEY_BITS) - np.uint64(1))
        times = bag_signatures((keys[first] >> _KEY_BITS).astype(np.int64), elements, weights, count, BANDS * BAND_PLACES)
        bands = np.zeros((count, BANDS), np.uint64)
        for k in range(BAND_PLACES):
            bands = mix(bands * np.uint64(3) + times[:, k::BAND_PLACES].copy().view(np.uint64))
        return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)

    def shingles(self) -> list[bytes]:
        """Each text's sorted shingles, 32 bits each."""
        values = (self.keys >> np.uint64(12)).astype(np.uint32)
        return [values[a:b].tobytes() for a, b in zip(self.offsets[:-1], self.offsets[1:])]


def document_sketches(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the ``node``, ``size`` and ``bands`` of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                bags = TextBags.of(block)
                listed = pa.FixedSizeListArray.from_arrays(pa.array(bags.bands().ravel()), BANDS)
                columns = [
                    batch.column("doc_id").slice(block.first, block.size), pa.array(bags.node),
                    pa.array(np.diff(bags.offsets).astype(np.int64)), listed.cast(pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "size", "bands"])

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    more = T._parse_datatype_string("node long, size long, bands array<long>")
    return texts.mapInArrow(sketch, T.StructType([texts.schema["doc_id"], *more]))


def shingles_of(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row for each of ``nodes``: ``node``, ``size`` and ``shingles``, read from the texts again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                bags = TextBags.of(block)
                columns = [pa.array(bags.node), pa.array(np.diff(bags.offsets).astype(np.int64)), pa.array(bags.shingles(), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "size", "shingles"])

    texts = documents.select("text").mapInArrow(read, "node long, size long, shingles binary")
    return texts.join(small_side(nodes), "node", "left_semi").dropDuplicates(["node"])


def compare(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each pair of sorted multisets, how much they share, and what the right one has more of (repeats numbered)."""
    sides = []
    for column in (left, right):
        values = column.to_pylist()
        rows = np.repeat(np.arange(len(values), dtype=np.uint64), [len(v) // 4 for v in values])
        keys = (rows << np.uint64(32)) | np.frombuffer(b"".join(values), np.uint32)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        sides.append((keys[first], np.diff(np.append(first, len(keys)))))
    (a, count_a), (b, count_b) = sides
    at = np.searchsorted(a, b)
    found = np.append(a, np.uint64(0))[at] == b
    found &= at < len(a)
    held = np.where(found, np.append(count_a, 0)[at], 0)
    row = (b >> np.uint64(32)).astype(np.int64)
    shared = np.bincount(row, np.minimum(held, count_b), len(left)).astype(np.int64)
    more = np.maximum(count_b - held, 0)
    turn = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
    extra = np.repeat((b & np.uint64(0xFFFFFFFF)).astype(np.int64), more) + (turn << 32)
    return shared, np.split(extra, np.searchsorted(np.repeat(row, more), np.arange(1, len(left))))


COMPARED = "hub long, node long, hub_size long, size long, shared long, extra array<long>"


def compare_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (``hub``, ``node``) with their sizes, shared shingles and those of which ``node`` has more.

    ``texts`` has ``node``, ``size`` and ``shingles``, one row per node.
    """
    pairs = stored(pairs, "text-pairs")
    named = small_side(pairs.select("node").union(pairs.select("hub")).distinct())
    texts = texts.join(named, "node", "left_semi")
    hubs = texts.select(F.col("node").alias("hub"), F.col("size").alias("hub_size"), F.col("shingles").alias("of_hub"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                shared, extra = compare(part.column("of_hub"), part.column("shingles"))
                columns = [*part.columns[:4], pa.array(shared), pa.array(extra, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["hub", "node", "hub_size", "size", "shared", "extra"])

    return (
        pairs.join(texts.select("node", "size", "shingles"), "node")
        .join(hubs, "hub")
        .select("hub", "node", "hub_size", "size", "of_hub", "shingles")
        .mapInArrow(measure, COMPARED)
    )


def linked(compared: DataFrame, similarity: float) -> DataFrame:
    """The compared pairs that are similar enough."""
    return compared.where(F.col("shared") >= similarity * (F.col("hub_size") + F.col("size") - F.col("shared"))).select(
        "hub", "node"
    )


def connected(links: DataFrame) -> DataFrame:
    """The group of every node of ``links`` (``hub``, ``node``), named by its smallest node: ``node``, ``label``."""
    both = stored(
        links.select("hub", "node").union(links.select(F.col("node").alias("hub"), F.col("hub").alias("node"))), "links"
    )
    labels = stored(
        both.groupBy("node").agg(F.least(F.min("hub"), F.first("node")).alias("label")), "labels"
    )
    while True:
        near = both.join(labels.withColumnRenamed("node", "hub"), "hub").select("node", "label")
        ahead = labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
        step = near.union(ahead.select("node", "next")).groupBy("node").agg(F.min("label").alias("least"))
        new = stored(labels.join(step, "node"), "labels")
        if new.where("least < label").isEmpty():
            return labels
        labels = new.select("node", F.least("label", "least").alias("label"))


def choose_hubs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of every bucket's hub with its other texts.

    The hub comes from the group with the fewest texts in the bucket, so that
    stragglers are settled first. Among those it is the text that meets most
    others over all buckets: likely the one that they are copies of.
    """
    members = members.join(labels, "node")
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    meets = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("meets"))
    groups = members.join(meets, "node").groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("meets", "node")).alias("best")
    )
    hubs = groups.groupBy("key").agg(F.max(F.struct(-F.col("n"), "best"))["best"]["node"].alias("hub"))
    return members.join(hubs, "key").where("node <> hub").select("hub", "node").distinct()


def undecided_pairs(compared: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Pairs around a hub, in different groups, that may be similar without a common extra shingle.

    Such texts share no more than either shares with the hub.
    """
    placed = compared.drop("extra").join(labels, "node")
    least = similarity / (1 + similarity)
    far = placed.where("shared < {0} * (hub_size + size)".format(least))
    other = placed.where("size < hub_size").select(
        "hub", *(F.col(c).alias(f"{c}_2") for c in ("node", "size", "shared", "label"))
    )
    needed = least * (F.col("size") + F.col("size_2"))
    return (
        far.join(other, "hub")
        .where((F.col("label") != F.col("label_2")) & (F.least("shared", "shared_2") >= needed))
        .select(F.col("node").alias("hub"), F.col("node_2").alias("node"))
        .distinct()
    )


def rare_extras(compared: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """The extra shingles in which a text must meet any similar one: ``key``, ``node``, ``label``, ``texts``.

    A text that needs n common extras meets a similar one among its extras
    without the n - 1 most frequent. Only those that texts of different groups
    share are listed, with the number of texts that have them.
    """
    least = similarity / (1 + similarity)
    smallest = compared.groupBy("hub").agg(F.min("size").alias("smallest"))
    needed = F.ceil(least * (F.col("size") + F.greatest("smallest", similarity * F.col("size"))) - F.col("shared") - 1e-6)
    extras = (
        compared.join(smallest, "hub")
        .join(labels, "node")
        .select("hub", "node", "label", (F.size("extra") - F.greatest(needed, F.lit(1)) + 1).alias("first"), "extra")
        .where("first > 0")
        .withColumn("all", F.size("extra"))
        .withColumn("extra", F.explode("extra"))
    )
    common = (
        extras.groupBy("hub", "extra")
        .agg(F.count(F.lit(1)).alias("texts"), F.min("label").alias("a"), F.max("label").alias("b"))
        .where("texts > 1")
    )
    own = Window.partitionBy("hub", "node")
    return (
        extras.join(common, ["hub", "extra"])
        .withColumn("place", F.col("all") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("texts", "extra")))
        .where("place <= first and a <> b")
        .select(F.xxhash64("hub", "extra").alias("key"), "node", "label", "texts")
    )


def link_candidates(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The groups that similar texts form: ``node``, ``label``.

    ``members`` has the ``key`` and ``node`` of every bucket, ``texts`` the
    shingles of every node.
    """
    labels = stored(texts.select("node", F.col("node").alias("label")), "labels")
    while not members.isEmpty():
        compared = stored(compare_texts(choose_hubs(members, labels), texts), "compared-texts")
        labels = merge_groups(labels, linked(compared, similarity))
        groups = compared.join(labels, "node").groupBy("hub").agg(F.min("label").alias("a"), F.max("label").alias("b"))
        compared = stored(compared.join(groups.where("a <> b").select("hub"), "hub", "left_semi"), "open-texts")
        extras = stored(rare_extras(compared, labels, similarity), "rare-extras")
        few = extras.where(F.col("texts") <= SMALL_BUCKET)
        meeting = few.join(few.selectExpr("key", "node as hub", "label as other"), "key").where("label < other")
        pairs = undecided_pairs(compared, labels, similarity).union(meeting.select("hub", "node")).distinct()
        labels = merge_groups(labels, linked(compare_texts(pairs, texts), similarity))
        members = extras.where(F.col("texts") > SMALL_BUCKET).select("key", "node")
    return labels


def merge_groups(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after joining the groups that ``links`` (``hub``, ``node``) connect."""
    between = stored(
        links.join(labels.select(F.col("node").alias("hub"), F.col("label").alias("from")), "hub")
        .join(labels, "node")
        .where(F.col("from") != F.col("label"))
        .select(F.col("from").alias("hub"), F.col("label").alias("node"))
        .distinct(),
        "group-links",
    )
    if between.isEmpty():
        return labels
    merged = connected(between).select(F.col("node").alias("label"), F.col("label").alias("joined"))
    return stored(labels.join(merged, "label", "left").select("node", F.coalesce("joined", "label").alias("label")), "labels")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Two texts are linked if the multisets of their shingles (five consecutive
    words, letters and digits only, A-Z in lower case) overlap by at least
    ``similarity``: the sum of the smaller counts over that of the larger ones.
    Linked texts are in one class. A text of fewer than five words is one
    shingle; texts without words are alike only if they are equal, and null
    is an empty text.

    Returns, for each row of ``documents``, ``doc_id``, ``class_id`` (the
    smallest id of the class), ``class_size`` in rows and ``kept`` (whether the
    document is the one that stands for its class). Rows that repeat an id
    stay or go together. Other columns are ignored.
    """
    sketches = stored(document_sketches(documents), "document-sketches")
    keys = sketches.where("size > 0").select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = stored(keys.join(small_side(buckets.select("key")), "key").distinct(), "bucket-members")
    texts = stored(shingles_of(documents, members.select("node").distinct()), "candidate-texts")
    labels = link_candidates(members, texts, similarity)
    placed = sketches.select("doc_id", "node").join(labels, "node", "left")
    placed = stored(placed.select("doc_id", F.coalesce("label", "node").alias("node")), "document-classes")
    classes = placed.groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "node").select(
        "doc_id", "class_id", "class_size", F.expr("doc_id <=> class_id").alias("kept")
    )
