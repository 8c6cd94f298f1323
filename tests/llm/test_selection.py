"""Fingerprints, filter audits and target sampling, against plain Python on small made-up rows."""

import collections
import hashlib
import math
import random
import re
import zlib
from itertools import permutations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from creditlake.llm import filter_audit, simhash, target_sampling
from tests.llm.test_corpus import table

#: Made-up rows with nulls, blanks, ties, repeats and a long text.
ODD_TEXTS = [None, "", " \n", "One", "one", "two words", "Grüße\x0baus 東京 heute", "a b c a b c", "x y " * 400_000, "a b c a b c"]


def plain_fingerprint(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups_match_all_pairs(spark):
    draw = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(8):
        words = [draw.choice("abcdefghijklmnop") * draw.randrange(1, 4) for _ in range(150)]
        for _ in range(draw.choice([1, 4, 20])):
            words[draw.randrange(150)] = "new"
            texts.append(" ".join(words))
    found = {r.doc_id: r for r in simhash.similar_fingerprints(table(spark, texts)).collect()}
    prints = [plain_fingerprint(t) if k != 8 else found[8].fingerprint % (1 << 64) for k, t in enumerate(texts)]
    assert [found[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == components(prints)
    assert simhash.similar_fingerprints(table(spark, texts).limit(0)).count() == 0


def test_long_texts_have_the_fingerprint_of_all_their_words(monkeypatch):
    text = " ".join(random.Random(7).choice(["Ab", "cde", "fghi", "j"]) for _ in range(3000))
    monkeypatch.setattr(simhash, "PIECE_BYTES", 5)
    assert simhash.fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("spread", [12, 24])
def test_no_link_is_lost_in_crowded_buckets(spark, spread):
    """Hundreds of fingerprints around one centre: large buckets with and without many groups."""
    draw = random.Random(spread)
    centre = draw.getrandbits(64)
    loose = draw.sample(range(64), spread)
    prints = {centre}
    while len(prints) < 300:
        prints.add(centre ^ sum(1 << k for k in draw.sample(loose, draw.randrange(1, min(spread, 9)))))
    prints = sorted(prints)
    rows = [(p - (1 << 64) if p >> 63 else p, 1 + (p == centre)) for p in prints]
    labels = {r.node % (1 << 64): r.label for r in simhash.link_fingerprints(spark.createDataFrame(rows, "fingerprint long, copies long")).collect()}
    expected = collections.defaultdict(set)
    for p, group in zip(prints, components(prints)):
        expected[group].add(p)
    found = collections.defaultdict(set)
    for p, label in labels.items():
        found[label].add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_filter_audit_matches_plain_counting(spark):
    draw = random.Random(3)
    texts = [None, "", "A B", "A B", "same " * 300, "x #" + " y" * 10] + [
        " ".join(draw.choice(["word", "Other", "LOUD", "a|b", *(f"w{k}" for k in range(draw.choice([5, 400])))]) for _ in range(draw.choice([50, 199, 200, 260])))
        for _ in range(60)
    ]
    texts += texts[10:20]
    sources = [draw.choice(["p", "q", None, ""]) for _ in texts]
    good, toxic = set(range(0, len(texts), 3)), set(range(0, len(texts), 7))
    ids = lambda chosen: spark.createDataFrame([(k,) for k in [*chosen, None, 3, 3]], "doc_id int")
    found = filter_audit.audit_filters(
        table(spark, texts, sources), filter_audit.text_filters(F.col("text")), {"good_lost": ids(good | {3}), "toxic_lost": ids(toxic | {3})}, "E"
    )
    good, toxic = good | {3}, toxic | {3}

    def failed(k):
        text = texts[k] or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text for t in texts[:k]),
        }
        return {name for name, fails in tests.items() if fails}

    fails, expected = [failed(k) for k in range(len(texts))], {}
    for part in {s or "" for s in sources}:
        own = [k for k, s in enumerate(sources) if (s or "") == part]
        shapley = collections.Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order):
                out = [k for k in left if name in fails[k]]
                left = [k for k in left if name not in fails[k]]
                shapley[name] += len(out)
                expected[part, "".join(order), step + 1] = [
                    len(left), len(out), sum(name in fails[k] for k in own) - len(out), sum(fails[k] == {name} for k in own),
                    len(good & set(out)), len(toxic & set(out)),
                ]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == expected
    nothing = table(spark, texts).limit(0)
    assert filter_audit.audit_filters(nothing, filter_audit.text_filters(F.col("text")), {}, "E").count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_target_sample_matches_plain_drawing(spark, longest):
    draw = random.Random(longest)
    texts = ODD_TEXTS + [" ".join(draw.choice(["Oak", "elm!", "fir-tree", "ash", "école"]) for _ in range(draw.randrange(60))) for _ in range(200)]
    target = ["oak oak elm", None, "ash, fir oak"]
    documents = table(spark, texts)
    other = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: r for r in target_sampling.sample_like(documents, other, longest=longest, buckets=100).collect()}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 100 for r in runs]

    own = [features(t) for t in texts]
    s, t = collections.Counter(b for _, f in own for b in f), collections.Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    scores = {}
    for k, (words, runs) in enumerate(own):
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        scores[k] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[k].n_words, found[k].n_features, found[k].weight, found[k].score) == (words, len(runs), weight, scores[k])
    fit = sorted((k for k, (words, _) in enumerate(own) if words >= 20), key=lambda k: (-scores[k], k))
    ranks = {k: place + 1 for place, k in enumerate(fit[: len(fit) // 10])}
    assert {k: r.rank for k, r in found.items() if r.rank is not None} == ranks
    assert target_sampling.sample_like(documents.limit(0), other).count() == 0


def test_words_of_a_part_of_a_batch():
    texts = pa.array(["Oak", "elm ash", None, "Fir oak  fir", ""])
    for column in (texts, texts.cast(pa.large_string())):
        words, rows, found = target_sampling.run_buckets(column.slice(1, 4), 2, 1000)
        assert words.tolist() == [2, 0, 3, 0]
        runs = [(0, b"elm"), (0, b"ash"), (2, b"fir"), (2, b"oak"), (2, b"fir"), (0, b"elm ash"), (2, b"fir oak"), (2, b"oak fir")]
        assert list(zip(rows.tolist(), found.tolist())) == [(row, zlib.crc32(run) % 1000) for row, run in runs]


def test_equal_scores_are_drawn_by_id(spark):
    rows = [(k, 30 if k else 3, 5 if k % 2 else 7) for k in range(21)] + [(None, 30, 7)]
    scored = spark.createDataFrame(rows, "doc_id int, n_words long, score long")
    drawn = target_sampling.draw_highest(scored, 20, (60, 100)).where("rank is not null").orderBy("rank").collect()
    assert [r.doc_id for r in drawn] == [2, 4, 6, 8, 10, 12, 14, 16, 18, 20, None, 1]
    assert [r["rank"] for r in drawn] == list(range(1, 13))
    assert target_sampling.draw_highest(scored.limit(0), 20, (10, 100)).count() == 0
