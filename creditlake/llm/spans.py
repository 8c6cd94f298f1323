"""Running a span finder over the texts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.words import text_column
from creditlake.shipping import ship_package


class Span(NamedTuple):
    """Part of a text, by bytes or code points; the end is exclusive."""

    kind: str
    start: int
    end: int


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"


def in_code_points(raw: bytes, spans: list[Span]) -> list[dict]:
    """Byte spans as code-point spans, counting each part of the text once."""
    places = sorted({p for s in spans for p in (s.start, s.end)})
    at, seen, last = {}, 0, 0
    for place in places:
        seen += len(raw[last:place].decode("utf-8", "replace"))
        at[place], last = seen, place
    return [{"kind": s.kind, "start": at[s.start], "end": at[s.end]} for s in spans]


def find_in_texts(
    documents: DataFrame, make_finder: Callable[[], Callable[[bytes], list[Span]]]
) -> DataFrame:
    """``doc_id`` and the ``spans`` that a finder gives for each text, in code points.

    ``make_finder`` runs once per task; the finder takes a text's UTF-8 bytes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            found = []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                raw = data[start:end].tobytes()
                found.append(in_code_points(raw, spans) if (spans := find(raw)) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, SPAN_TYPE)], ["doc_id", "spans"]
            )

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    out = T.StructType([texts.schema["doc_id"], T.StructField("spans", T._parse_datatype_string(SPANS_DDL))])
    return texts.mapInArrow(scan, out)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
