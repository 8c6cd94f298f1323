"""Personal data in texts: fixed rules, and a semi-Markov model for what they miss.

The rules find email addresses, IP addresses, card and phone numbers in their
usual forms. Around digits and at-signs, a semi-Markov conditional random field
then scores whole runs of tokens as one entity and chooses boundaries and kinds
together. It is trained on what the rules found, partly written in other ways,
so it also knows such numbers without the form that the rules ask for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.spans import SPAN_TYPE, SPANS_DDL, Span, in_code_points
from creditlake.llm.tables import stored
from creditlake.llm.words import text_column
from creditlake.shipping import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(rb"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
CORE = re.compile(r"[\w+(](?:.*[\w)])?", re.S)
MARK = re.compile("[0-9@]")
#: The most tokens of one entity: a card number of four groups with dashes between them has seven.
LONGEST = 7
#: The most different windows that the model learns from, for each kind and for those without any.
WINDOWS_PER_KIND = 300
#: Windows of more characters are not learnt from.
TRAINING_LENGTH = 300
STEPS, STEP_SIZE, PENALTY = 80, 8.0, 3e-4


def luhn(digits: str) -> bool:
    """Whether a card number's check digit holds."""
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(doubled)) % 10 == 0


def rule_spans(raw: bytes) -> list[Span]:
    """Spans that the rules find, by kind and then start; those of one kind don't overlap."""
    spans, free, at = [], 0, raw.find(b"@")
    while at >= 0:
        start = at
        while start > free and raw[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(raw, at + 1)):
            free = domain.end()
            spans.append(Span("email", start, free))
        else:
            free = at + 1
        at = raw.find(b"@", free)
    spans += [Span("ip", *m.span()) for m in IP.finditer(raw) if all(int(p[-9:]) < 256 and len(p.lstrip(b"0")) < 4 for p in m[0].split(b"."))]
    for m in CARD.finditer(raw):
        digits = re.sub(rb"[^0-9]", b"", m[0]).decode()
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span()))
    return spans + [Span("phone", *m.span()) for m in PHONE.finditer(raw) if 9 <= len(re.findall(rb"[0-9]", m[0])) <= 15]


def features(text: str, before: str) -> list[float]:
    """What a whole candidate span looks like."""
    digits = re.sub(r"[^0-9]", "", text)
    n, parts = len(digits), text.split(".")
    marks = {c for c in text if not c.isalnum()}
    plain = not re.search(r"[^0-9 ().+-]", text)
    hint = before.strip(".,:;()").lower()
    return [
        1.0,
        "@" in text and "." in text.rpartition("@")[2],
        text.count("@") > 1 or "@" in text and bool(re.search(r"\s", re.sub(r"\s*@\s*", "@", text))),
        plain,
        *(low <= n <= high for low, high in ((1, 6), (7, 8), (9, 12), (13, 15), (16, 19), (20, 10**9))),
        plain and 13 <= n <= 19 and luhn(digits),
        len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        text.startswith("+"),
        plain and "(" in marks and ")" in marks,
        plain and len(re.findall("[0-9]+", text)) in (3, 4) and 9 <= n <= 12,
        bool(marks & set("=/\"'_:#")),
        text.isdigit(),
        hint in ("tel", "phone", "call", "fax", "mobile"),
        hint in ("mail", "email", "e-mail", "ip", "host", "card"),
    ]


N_FEATURES = len(features("", ""))


@dataclass
class Lattice:
    """The candidate spans of a window: token bounds, text bounds and features."""

    tokens: int
    bounds: list[tuple[int, int]]
    spans: list[tuple[int, int]]
    features: np.ndarray

    @classmethod
    def of(cls, text: str, before: str) -> Lattice:
        tokens = [m.span() for m in re.finditer(r"\S+", text)]
        marks = [0, *accumulate(bool(MARK.search(text, *t)) for t in tokens)]
        bounds, spans, rows = [], [], []
        for first, (start, _) in enumerate(tokens):
            for last in range(first, min(first + LONGEST, len(tokens))):
                if marks[first] == marks[last + 1]:
                    continue
                core = CORE.search(text, start, tokens[last][1])
                if core and core.end() > tokens[last][0] and core.start() < tokens[first][1]:
                    bounds.append((first, last + 1))
                    spans.append(core.span())
                    rows.append(features(core[0], before if first == 0 else text[slice(*tokens[first - 1])]))
        return cls(len(tokens), bounds, spans, np.array(rows, float).reshape(-1, N_FEATURES))

    def best(self, weights: np.ndarray) -> list[tuple[int, int]]:
        """The best choice of spans, as numbers of span and kind; tokens outside score 0."""
        scores = self.features @ weights.T
        total, back = [0.0] * (self.tokens + 1), [None] * (self.tokens + 1)
        ending: dict[int, list[int]] = {}
        for k, (_, end) in enumerate(self.bounds):
            ending.setdefault(end, []).append(k)
        for end in range(1, self.tokens + 1):
            total[end] = total[end - 1]
            for k in ending.get(end, []):
                kind = int(scores[k].argmax())
                if (value := total[self.bounds[k][0]] + scores[k, kind]) > total[end]:
                    total[end], back[end] = value, (k, kind)
        chosen, end = [], self.tokens
        while end:
            if back[end] is None:
                end -= 1
            else:
                chosen.append(back[end])
                end = self.bounds[back[end][0]][0]
        return chosen[::-1]

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """The features of each kind that the model expects over all choices of spans."""
        scores = self.features @ weights.T
        span_total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(self.tokens + 1, -np.inf), np.full(self.tokens + 1, -np.inf)
        ahead[0] = behind[-1] = 0.0
        order = sorted(range(len(self.bounds)), key=lambda k: self.bounds[k][1])
        at = 0
        for end in range(1, self.tokens + 1):
            ahead[end] = ahead[end - 1]
            while at < len(order) and self.bounds[order[at]][1] == end:
                k = order[at]
                ahead[end] = np.logaddexp(ahead[end], ahead[self.bounds[k][0]] + span_total[k])
                at += 1
        at = len(self.bounds) - 1
        for start in range(self.tokens - 1, -1, -1):
            behind[start] = behind[start + 1]
            while at >= 0 and self.bounds[at][0] == start:
                behind[start] = np.logaddexp(behind[start], behind[self.bounds[at][1]] + span_total[at])
                at -= 1
        outside = np.array([ahead[a] + behind[b] for a, b in self.bounds]) - ahead[-1]
        return np.exp(scores + outside[:, None]).T @ self.features


#: Other numbers that texts hold: dates, times, versions, amounts and references.
OTHER_NUMBERS = (
    "2024-01-05", "05.01.2024", "12:30:05", "v2.0.1", "3.11.4-2", "1,250.00", "10-20", "0017-2024", "2024-01-05 12:30",
    "1200 1500 1800", "12345678", "2019-2024",
)


def wrong_digit(text: str) -> str:
    """A card number with its last digit changed, which makes it none."""
    return text[:-1] + str((int(text[-1]) + 1) % 10)


def rewritten(kind: str, text: str, turn: int) -> str:
    """The same number as people also write it; other kinds stay."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "phone" and turn % 2 and len(digits) >= 10:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        forms = f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} - {office} - {line}"
        return forms[turn // 2 % 4]
    if kind == "card" and turn % 2:
        return (".", "/", " - ")[turn // 2 % 3].join(re.findall("[0-9]{1,4}", digits))
    if kind == "email" and turn % 4 == 1:
        return text.replace("@", " @ ")
    return text


def train(windows: list[tuple[str, str, list[tuple[str, int, int]]]]) -> np.ndarray:
    """Weights of each kind from windows (word before, text, spans found by rule), by gradient ascent."""
    weights, examples = np.zeros((len(KINDS), N_FEATURES)), []
    for turn, (before, text, spans) in enumerate(windows):
        written, done, truth = "", 0, {}
        for kind, start, end in sorted(spans, key=lambda s: s[1]):
            written += text[done:start]
            new = rewritten(kind, text[start:end], turn)
            if kind == "card" and turn % 3 == 0:
                new = wrong_digit(new)
            else:
                truth[(len(written), len(written) + len(new))] = KINDS.index(kind)
            written, done = written + new, end
        lattice = Lattice.of(written + text[done:], before)
        found, known = np.zeros_like(weights), 0
        for k, span in enumerate(lattice.spans):
            if span in truth:
                found[truth[span]] += lattice.features[k]
                known += 1
        if lattice.bounds and known == len(truth):
            examples.append((lattice, found))
    others = [(lattice, np.zeros_like(weights)) for lattice in (Lattice.of(n, "") for n in OTHER_NUMBERS) if lattice.bounds]
    examples += others * (len(examples) // 50)
    for _ in range(STEPS if examples else 0):
        slope = sum(found - lattice.expected(weights) for lattice, found in examples) / len(examples)
        weights += STEP_SIZE * (slope - PENALTY * weights)
    return weights


WINDOW_DDL = "array<struct<start: bigint, before: string, text: string>>"
WINDOW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("before", pa.string()), ("text", pa.string())]))


def text_windows(raw: bytes) -> list[dict]:
    """The stretches of a text that the model looks at, with their start in code points.

    They reach as far around every token with a digit or at-sign as an entity may.
    """
    text = raw.decode("utf-8", "replace")
    tokens = list(re.finditer(r"\S+", text))
    bounds: list[list[int]] = []
    for k, token in enumerate(tokens):
        if MARK.search(token[0]):
            first, last = max(0, k - LONGEST + 1), min(len(tokens), k + LONGEST) - 1
            if bounds and first <= bounds[-1][1] + 1:
                bounds[-1][1] = last
            else:
                bounds.append([first, last])
    return [
        {"start": tokens[a].start(), "before": tokens[a - 1][0] if a else "", "text": text[tokens[a].start() : tokens[b].end()]}
        for a, b in bounds
    ]


def scan_rules(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` spans found by rule and the ``windows`` for the model."""
    possible = re.compile(rb"[0-9@]")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            base, windows = [], []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                raw = data[start:end].tobytes()
                near = bool(possible.search(raw))
                base.append(in_code_points(raw, rule_spans(raw)) if near else [])
                windows.append(text_windows(raw) if near else [])
            columns = [batch.column("doc_id"), pa.array(base, SPAN_TYPE), pa.array(windows, WINDOW_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "windows"])

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    more = T._parse_datatype_string(f"base {SPANS_DDL}, windows {WINDOW_DDL}")
    return texts.mapInArrow(scan, T.StructType([texts.schema["doc_id"], *more]))


def _inside(window: dict, spans: list[dict]) -> list[tuple[str, int, int]]:
    start, end = window["start"], window["start"] + len(window["text"])
    return [(s["kind"], s["start"] - start, s["end"] - start) for s in spans if start <= s["start"] and s["end"] <= end]


def training_windows(scanned: DataFrame) -> list[tuple[str, str, list[tuple[str, int, int]]]]:
    """Windows to learn from, as ``train`` takes them: for each kind and for none, those first by hash, without repeats."""
    inside = "filter(base, s -> s.start >= window.start and s.end <= window.start + char_length(window.text))"
    places = (
        scanned.select("base", F.explode("windows").alias("window"))
        .where(F.char_length("window.text") < TRAINING_LENGTH)
        .select("window", F.expr(inside).alias("base"), F.xxhash64("window.text", "window.before").alias("key"))
    )
    kinds = F.expr("if(size(base) > 0, array_distinct(base.kind), array('none'))")
    keys = stored(places.select(F.explode(kinds).alias("kind"), "key").distinct(), "personal-data-keys")
    chosen = {
        row.key for kind in (*KINDS, "none") for row in keys.where(F.col("kind") == kind).orderBy("key").limit(WINDOWS_PER_KIND).collect()
    }
    sample = places.where(F.col("key").isin(sorted(chosen))).dropDuplicates(["key"]).collect() if chosen else []
    return [(r.window["before"], r.window["text"], _inside(r.window, r.base)) for r in sorted(sample, key=lambda r: r.key)]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document's whole text.

    Returns ``doc_id``, ``base`` (the spans found by rule, by kind in the order
    of ``KINDS`` and then start) and ``spans`` (those and what the model adds,
    in the same order). Spans have ``kind``, ``start`` and ``end`` in code
    points, end exclusive; added ones overlap no others. The model learns from
    at most ``WINDOWS_PER_KIND`` different places of each kind and as many
    without any, chosen by hash, and adds nothing if there are none. Null and empty texts have no spans, repeated rows give
    repeated results, and other columns are ignored.
    """
    scanned = stored(scan_rules(documents), "personal-data")
    weights = train(training_windows(scanned))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for base, windows in zip(batch.column("base").to_pylist(), batch.column("windows").to_pylist()):
                spans = list(base)
                for window in windows:
                    taken = _inside(window, base)
                    lattice = Lattice.of(window["text"], window["before"])
                    for k, kind in lattice.best(weights):
                        start, end = lattice.spans[k]
                        if not any(a < end and start < b for _, a, b in taken):
                            at = window["start"]
                            spans.append({"kind": KINDS[kind], "start": at + start, "end": at + end})
                out.append(sorted(spans, key=lambda s: (KINDS.index(s["kind"]), s["start"])))
            columns = [batch.column("doc_id"), batch.column("base"), pa.array(out, SPAN_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "spans"])

    out = T.StructType([*scanned.schema.fields[:2], T.StructField("spans", scanned.schema["base"].dataType)])
    return scanned.mapInArrow(decide, out)
