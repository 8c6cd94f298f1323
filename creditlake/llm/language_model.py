"""Scoring texts with a language model learnt from the corpus.

The probability of a word is that of its class after the words before it, times
that of the word within its class after the same words. Both factors are
maximum-entropy models, trained by gradient steps in every partition and
averaged. The second has a number of outputs for each class; counts of all words
of the training texts tell words of the same output apart.

Word counts may be larger than any one task can hold. Each chunk of texts
therefore asks for the counts of its distinct words by ranges of their hashes,
every range is counted in one place, and the answers go back to the chunks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm import class_model
from creditlake.llm.class_model import CLASSES, GROUPS, OUTPUTS, ROWS, WITHIN_ROWS, Tokens, Trainer, log_probabilities, within_class
from creditlake.llm.tables import stored, summed
from creditlake.llm.words import TOKEN_BYTES, find_words, text_blocks
from creditlake.shipping import ship_package

CHUNK_BLOCKS = 8
#: About as many bytes of words are counted in one place.
RANGE_BYTES = 16 << 20
PIECE = "chunk string, part int, hashes binary, trained binary, groups binary"
ANSWER = "chunk string, part int, counts binary, totals binary"


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """The rows and tokens of every block of texts."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            yield batch.slice(block.first, block.size), Tokens(block, find_words(block, TOKEN_BYTES))


def learn_classes(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word ending, from which endings follow which in ``texts``, and first weights within classes."""
    endings = class_model.ENDING_ROWS
    shape = (endings, endings + OUTPUTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, tokens in _token_blocks(batches):
            total[:, :endings] += class_model.following(tokens)
            total[:, endings:] += class_model.outputs_of_endings(tokens)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = summed(texts.mapInArrow(count, "sums binary"), shape)
    classes = class_model.ending_classes(sums[:, :endings])
    return classes, class_model.first_within_weights(sums[:, endings:], classes)


def learn_weights(texts: DataFrame, classes: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights of classes and within classes: each partition learns from its texts, and they are averaged by tokens."""
    size = ROWS * CLASSES

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_class, of_word, seen = Trainer(np.zeros((ROWS, CLASSES), np.float32)), Trainer(within), 0
        for _, tokens in _token_blocks(batches):
            history, own = tokens.history(), classes[tokens.endings]
            of_class.learn(history, own)
            of_word.learn(within_class(history, own), tokens.outputs)
            seen += len(tokens.hashes)
        out = np.concatenate([of_class.weights.ravel(), of_word.weights.ravel(), [1.0]]) * float(seen)
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["sums"])

    sums = summed(texts.mapInArrow(learn, "sums binary"), (size + WITHIN_ROWS * OUTPUTS + 1,))
    weights = (sums[:-1] / max(sums[-1], 1.0)).astype(np.float32)
    return weights[:size].reshape(ROWS, CLASSES), weights[size:].reshape(WITHIN_ROWS, OUTPUTS)


def read_chunks(texts: DataFrame, classes: np.ndarray, weights: np.ndarray, within: np.ndarray) -> DataFrame:
    """Chunks of texts with their distinct words, and which texts have them.

    ``documents`` lists each text's ``doc_id``, ``held_out``, number of tokens
    and score of their classes and outputs. Tokens stand in the order of their
    hashes: ``tokens`` has the text of each and ``repeats`` the tokens of each
    distinct word, ``groups`` its class and output.
    """
    score_log10 = 1 / np.log(10)
    described = T.StructType(
        [
            texts.schema["doc_id"],
            *T._parse_datatype_string("held_out boolean, n_tokens long, group_score double"),
        ]
    )
    out = T.StructType(
        [
            *T._parse_datatype_string("chunk string"),
            T.StructField("documents", T.ArrayType(described)),
            *T._parse_datatype_string("tokens binary, repeats binary, hashes binary, trained binary, groups binary"),
        ]
    )

    def pack(parts: list[tuple[pa.RecordBatch, Tokens, np.ndarray]]) -> pa.RecordBatch:
        rows = pa.Table.from_batches([p[0].select(["doc_id", "held_out"]) for p in parts]).combine_chunks()
        before = np.cumsum([0] + [p[0].num_rows for p in parts])
        hashes = np.concatenate([p[1].hashes for p in parts])
        text = np.concatenate([p[1].rows + at for p, at in zip(parts, before)])
        groups = np.concatenate([classes[p[1].endings] * OUTPUTS + p[1].outputs for p in parts])
        scores = np.bincount(text, np.concatenate([p[2] for p in parts]), len(rows)) * score_log10
        documents = pa.StructArray.from_arrays(
            [
                rows.column("doc_id").combine_chunks(), rows.column("held_out").combine_chunks(),
                pa.array(np.bincount(text, minlength=len(rows))), pa.array(scores),
            ],
            described.names,
        )
        order = np.argsort(hashes)
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        training = ~rows.column("held_out").to_numpy()[text[order]]
        values = [
            text[order].astype(np.uint32), np.diff(np.append(first, len(order))).astype(np.uint32),
            hashes[order[first]], np.add.reduceat(training, first, dtype=np.uint32), groups[order[first]].astype(np.uint16),
        ]
        lists = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), documents)
        packed = [pa.array([v.tobytes()], pa.binary()) for v in values]
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), lists, *packed], out.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for rows, tokens in _token_blocks(batches):
            own, scores = classes[tokens.endings], np.zeros(len(tokens.hashes))
            history = tokens.history()
            for start in range(0, len(own), class_model.BATCH_TOKENS):
                part = slice(start, start + class_model.BATCH_TOKENS)
                of_class = log_probabilities(weights, history[part], own[part])
                scores[part] = of_class + log_probabilities(within, within_class(history[part], own[part]), tokens.outputs[part])
            parts.append((rows, tokens, scores))
            if len(parts) == CHUNK_BLOCKS:
                yield pack(parts)
                parts = []
        if parts:
            yield pack(parts)

    return texts.mapInArrow(read, out)


def count_words(chunks: DataFrame, parts: int) -> DataFrame:
    """For every chunk, how often the training texts have each of its distinct words.

    One row per chunk and range of hashes; a row without a chunk has the
    range's totals: words and distinct words of each class and output.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["hashes"], np.uint64)
                trained, groups = np.frombuffer(row["trained"], np.uint32), np.frombuffer(row["groups"], np.uint16)
                part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                bounds = np.searchsorted(part, np.arange(parts + 1))
                ranges = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["chunk"]] * len(ranges)), pa.array([k for k, _ in ranges], pa.int32()),
                        *(pa.array([v[s].tobytes() for _, s in ranges], pa.binary()) for v in (hashes, trained, groups)),
                    ],
                    ["chunk", "part", "hashes", "trained", "groups"],
                )

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(asked.hashes), np.uint64)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(word, np.frombuffer(b"".join(asked.trained), np.uint32))
        groups = np.frombuffer(b"".join(asked.groups), np.uint16)[first]
        totals = np.concatenate([np.bincount(groups, w, GROUPS) for w in (counts, counts > 0)])
        ends = np.cumsum([len(h) // 8 for h in asked.hashes])
        packed = [c.astype(np.uint64).tobytes() for c in np.split(counts[word], ends[:-1])]
        own = {"chunk": asked.chunk, "part": asked.part, "counts": packed, "totals": None}
        whole = {"chunk": [None], "part": [None], "counts": [None], "totals": [totals.astype(float).tobytes()]}
        return pd.concat([pd.DataFrame(own), pd.DataFrame(whole)]).astype({"part": "Int32"})

    asked = chunks.select("chunk", "hashes", "trained", "groups").mapInArrow(ask, PIECE)
    return asked.groupBy("part").applyInPandas(answer, ANSWER)


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """How probable the model finds every document's whole text.

    Tokens are the words between white space, A-Z in lower case, and one end
    for each text. The model learns from the rows for which ``held_out`` is
    false. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` (log10
    probability by word counts alone) and ``score`` (that of the model). A
    null or empty text is just its end. Repeated rows count and are scored one
    by one; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where(~F.col("held_out")).select("text")
    classes, within = learn_classes(training)
    weights, within = learn_weights(training, classes, within)
    chunks = stored(read_chunks(texts, classes, weights, within), "text-chunks")
    asked = chunks.agg(F.coalesce(F.sum(F.octet_length("hashes")), F.lit(0))).first()[0]
    answers = stored(count_words(chunks, asked // RANGE_BYTES + 1), "word-counts")
    sums = summed(answers.where("chunk is null").select("totals"), (2 * GROUPS,))
    words, distinct = sums[:GROUPS], sums[GROUPS:]
    base_total = np.log10(words.sum() + 0.5 * (distinct.sum() + 1))
    group_totals = np.log10(words + 0.5 * (distinct + 1))
    train_tokens = int(words.sum())
    described = chunks.schema["documents"].dataType.elementType
    out = T.StructType(
        [
            described["doc_id"],
            *T._parse_datatype_string(
                "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
            ),
        ]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                documents = batch.column("documents").slice(k, 1).flatten()
                size, n_tokens = len(documents), documents.field("n_tokens").to_numpy()
                text = np.frombuffer(batch.column("tokens")[k].as_buffer(), np.uint32)
                repeats = np.frombuffer(batch.column("repeats")[k].as_buffer(), np.uint32)
                answered = sorted(batch.column("counts")[k].as_py(), key=lambda a: a["part"])
                counts = np.frombuffer(b"".join(a["counts"] for a in answered), np.uint64)
                known = np.bincount(text, np.repeat(counts > 0, repeats), size).astype(np.int64)
                groups = np.frombuffer(batch.column("groups")[k].as_buffer(), np.uint16)
                logs = np.bincount(text, np.repeat(np.log10(counts + 0.5), repeats), size)
                totals = np.bincount(text, np.repeat(group_totals[groups], repeats), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        documents.field("doc_id"), documents.field("held_out"), pa.array(n_tokens), pa.array(known),
                        pa.array(np.full(size, train_tokens)), pa.array(logs - n_tokens * base_total),
                        pa.array(logs - totals + documents.field("group_score").to_numpy()),
                    ],
                    out.names,
                )

    counted = answers.where("chunk is not null").groupBy("chunk").agg(F.collect_list(F.struct("part", "counts")).alias("counts"))
    return chunks.select("chunk", "documents", "tokens", "repeats", "groups").join(counted, "chunk").mapInArrow(score, out)
