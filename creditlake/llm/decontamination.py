"""Finding benchmark texts inside documents.

Each batch of documents becomes an FM-index over words, which is searched for
every phrase of the benchmark at once. The index's alphabet is the benchmark's
vocabulary: a word outside it can't be part of an occurrence and only ends a
run, and runs shorter than every phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.tables import stored
from creditlake.llm.text_index import FmIndex
from creditlake.llm.words import ALNUM_BYTES, find_words, text_blocks
from creditlake.shipping import ship_package

PHRASE_WORDS = 10
#: Benchmark text searched in one pass over the documents; more takes more passes.
PASS_CHARACTERS = 20_000_000
FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


@dataclass
class Phrases:
    """Distinct phrases of a benchmark, as rows of vocabulary numbers padded with 0."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    phrase_of: np.ndarray
    item_of: np.ndarray
    items: list[str]

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers from 1 on; 0 for words outside it."""
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        out[at] = np.where(self.vocabulary[place] == hashes[at], place + 1, 0)
        return out


def benchmark_phrases(items: list[str | None], texts: pa.Array, length: int = PHRASE_WORDS) -> Phrases | None:
    """Every run of ``length`` words of each item; a shorter item is one phrase. None without any words."""
    rows, owner, names = [], [], sorted({i for i in items if i is not None})
    number = {name: k for k, name in enumerate(names)}
    for block in text_blocks(texts):
        words = find_words(block, ALNUM_BYTES)
        for k, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
            for at in range(start, max(end - length, start) + 1 if end > start else start):
                rows.append(words.hashes[at : min(at + length, end)])
                owner.append(number.get(items[block.first + k], -1))
    if not rows:
        return None
    lengths = np.array([len(r) for r in rows])
    vocabulary, numbers = np.unique(np.concatenate(rows), return_inverse=True)
    table = np.zeros((len(rows), length), np.int64)
    table[np.arange(length) < lengths[:, None]] = numbers + 1
    distinct, phrase_of = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([phrase_of.ravel(), owner], axis=1), axis=0)
    pairs = pairs[pairs[:, 1] >= 0]
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), pairs[:, 0], pairs[:, 1], names)


def search_texts(texts: pa.Array, phrases: Phrases | None) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
    """For each text: how many words it has, the word spans that phrases cover, and the items they come from."""
    counts, numbers = [], []
    for block in text_blocks(texts):
        words = find_words(block, ALNUM_BYTES)
        counts.append(np.diff(words.offsets))
        if phrases is not None:
            numbers.append(phrases.numbers(words.hashes).astype(np.int32))
    n_words = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    spans: list[list[dict]] = [[] for _ in n_words]
    items: list[list[str]] = [[] for _ in n_words]
    number = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
    if phrases is None or not len(number):
        return n_words, spans, items
    offsets = np.concatenate([[0], np.cumsum(n_words)])
    joined = np.zeros(len(number), bool)
    joined[1:] = (number[1:] > 0) & (number[:-1] > 0)
    joined[offsets[:-1][n_words > 0]] = False
    starts = np.flatnonzero(~joined)
    lengths = np.diff(np.append(starts, len(number)))
    known = number[starts] > 0
    starts, lengths = starts[known], lengths[known]
    long = lengths >= phrases.lengths.min()
    starts, lengths = starts[long], lengths[long]
    if not len(starts):
        return n_words, spans, items
    place = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    phrase, at = FmIndex(number[place], lengths).locate(phrases.rows, phrases.lengths)
    at = place[at]
    covered = np.zeros(len(number) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + phrases.lengths[phrase], -1)
    hit = np.cumsum(covered) > 0
    text = np.searchsorted(offsets, at, "right") - 1
    hit_texts = np.unique(text)
    for k in hit_texts.tolist():
        inside = np.flatnonzero(np.diff(np.concatenate([[False], hit[offsets[k] : offsets[k + 1]], [False]])))
        spans[k] = [{"start": a, "end": b} for a, b in inside.reshape(-1, 2).tolist()]
    for k, p in np.unique(np.stack([text, phrase], axis=1), axis=0).tolist():
        low, high = np.searchsorted(phrases.phrase_of, [p, p + 1])
        items[k] += [phrases.items[i] for i in phrases.item_of[low:high].tolist()]
    return n_words, spans, [sorted(set(i)) for i in items]


#: Sorted spans with those that touch or overlap made one.
MERGED = """
aggregate(
  array_sort(flatten(collect_list(spans))),
  cast(array() as array<struct<start: bigint, end: bigint>>),
  (done, s) -> if(
    try_element_at(done, -1).end >= s.start,
    concat(slice(done, 1, size(done) - 1), array(named_struct(
      'start', try_element_at(done, -1).start, 'end', greatest(try_element_at(done, -1).end, s.end)))),
    concat(done, array(s))))
"""


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = PHRASE_WORDS,
    pass_characters: int = PASS_CHARACTERS,
) -> DataFrame:
    """Where benchmark texts stand in documents.

    An item occurs where ``phrase_words`` of its consecutive words do, or all
    of them if it has fewer. Words are runs of letters and digits, A-Z in
    lower case. Returns, for each row of ``documents``, ``doc_id``,
    ``n_words``, ``spans`` (word positions to remove, merged, end exclusive)
    and ``items`` (the ids of the items found, sorted as text). ``benchmark``
    has ``item_id`` and ``text``; the words of items without an id are found
    but name no item. Null and empty texts have no words. Other columns are
    ignored; an empty benchmark finds nothing.

    A benchmark beyond ``pass_characters`` is searched part by part.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // pass_characters
    texts = documents.select("doc_id", "text")
    if parts > 1:
        items = stored(items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts))), "benchmark-parts")
        texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    passes = [_search(texts, items if parts == 1 else items.where(F.col("part") == k), phrase_words) for k in range(parts)]
    if parts == 1:
        return passes[0]
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return (
        found.groupBy("row", "doc_id")
        .agg(
            F.first("n_words").alias("n_words"),
            F.expr(MERGED).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .drop("row")
    )


def _search(texts: DataFrame, items: DataFrame, phrase_words: int) -> DataFrame:
    """One pass over the documents with a benchmark small enough for every task to hold."""
    table = items.select("item_id", "text").toArrow().combine_chunks()
    column = pa.chunked_array(table.column("text")).combine_chunks()
    phrases = benchmark_phrases(table.column("item_id").to_pylist(), column, phrase_words)
    shared = texts.sparkSession.sparkContext.broadcast(phrases)
    named = [f for f in texts.schema if f.name != "text"]
    out = T.StructType([*named, *T._parse_datatype_string(FOUND)])
    types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = search_texts(batch.column("text"), shared.value)
            columns = [pa.array(values, kind) for values, kind in zip(found, types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in named), *columns], out.names)

    return texts.mapInArrow(search, out)
