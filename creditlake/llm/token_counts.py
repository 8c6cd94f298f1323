"""Counting unigram tokens without writing them out.

The vocabulary's pieces go into an Aho-Corasick automaton. It lists every piece
that ends at each character of a word, and one pass over them carries the best
score of the text so far and the number of pieces behind it. No path is kept.
Ties fall as in the tokenizer itself: of equally good pieces that end at the
same place, the longest wins. Words repeat, so each task remembers their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from creditlake.shipping import ship_package

SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers before it starts anew.
REMEMBERED = 200_000


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with unigram scores.

    A file of merge ranks holds no probabilities; its pieces get those of
    Zipf's law by rank. The unknown piece comes first; control pieces are left
    out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size()) if not model.is_control(k)]
    total = sum(1 / (k + 1) for k in range(len(pieces)))
    return [(piece, -math.log((k + 1) * total)) for k, piece in enumerate(pieces)]


@dataclass
class PieceCounter:
    """Counts the tokens of texts under a unigram vocabulary with byte fallback.

    Text is split before every space; a space counts as part of the word after
    it, and one is put before the first word. A character outside the
    vocabulary counts as one token for each of its UTF-8 bytes.
    """

    vocabulary: list[tuple[str, float]]

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in self.vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in self.vocabulary) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def word(self, word: str) -> int:
        """The number of tokens of one word, its leading space included."""
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        strange = not self.single.issuperset(word)
        done = 0
        for last, (length, score) in self.automaton.iter(word):
            if strange:
                self._pass_unknown(word, best, count, done, last)
                done = last
            end, start = last + 1, last + 1 - length
            total = best[start] + score
            if total > best[end]:
                best[end], count[end] = total, count[start] + 1
        if strange:
            self._pass_unknown(word, best, count, done, len(word))
        return count[-1]

    def _pass_unknown(self, word: str, best: list[float], count: list[int], first: int, last: int) -> None:
        """Steps over the characters ``first`` to ``last`` that are no piece of their own."""
        for k in range(first, last):
            if word[k] not in self.single and best[k] + self.unknown > best[k + 1]:
                best[k + 1] = best[k] + self.unknown
                count[k + 1] = count[k] + len(word[k].encode("utf-8", "surrogatepass"))

    def text(self, text: str) -> int:
        """The number of tokens of a text; an empty one has none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = (text[1:] if text[0] == " " else text).split(" ")
        counts, total = self.counts, 0
        for word in words:
            known = counts.get(word)
            if known is None:
                if len(counts) >= REMEMBERED:
                    counts.clear()
                known = counts[word] = self.word(SPACE + word)
            total += known
        return total


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text.

    ``vocabulary`` lists pieces and scores, as :func:`unigram_vocabulary`
    returns them. Null and empty texts have no tokens; repeated rows give
    repeated results and other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = [counter.text(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(count, T.StructType([texts.schema["doc_id"], T.StructField("n_tokens", T.LongType())]))
