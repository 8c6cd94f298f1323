"""Operations on a whole corpus, against brute force on small made-up rows."""

import collections
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from creditlake.llm import decontamination, exact_duplicates, language_model, mixing, near_duplicates, quality
from creditlake.llm.bag_signatures import bag_signatures
from creditlake.llm.text_index import FmIndex

SCHEMA = "doc_id int, text string, source string, keep_id string, row int"


def table(spark, texts, sources=None):
    """Documents with extra columns named like working columns."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(k, t, s, "x", 1) for k, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def test_exact_duplicates_even_if_digests_collide(spark):
    documents = table(spark, ["a  b", "a\nb", None, "", "c", "a b ", "c"])
    for digest in (exact_duplicates.text_digest, lambda text: F.substring(exact_duplicates.text_digest(text), 1, 0)):
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(documents, digest).collect()}
        assert found == {
            0: (0, 2, True), 1: (0, 2, False), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (4, 2, False),
        }
    assert exact_duplicates.exact_duplicates(documents.limit(0)).count() == 0


def test_signatures_estimate_weighted_jaccard():
    draw, errors = np.random.default_rng(1), []
    for _ in range(80):
        elements, a = draw.integers(0, 2**63, 200).astype(np.uint64), draw.integers(0, 6, 200)
        b = np.where(draw.random(200) < 0.8, a, draw.integers(0, 40, 200))
        rows = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
        weights = np.concatenate([a[a > 0], b[b > 0]]).astype(float)
        found = bag_signatures(rows, np.concatenate([elements[a > 0], elements[b > 0]]), weights, 2, 500)
        errors.append((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "", "one two", "One, two!", "...", "x " * 100, "x " * 90, "x " * 60]
    for _ in range(12):
        base = [word() for _ in range(80)]
        for _ in range(draw.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(80)] = word()
            texts.append(" ".join(copy))

    def shingles(text):
        words = re.findall("[a-z0-9]+", (text or "").lower())
        return collections.Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else None

    bags, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            alike = sum((a & b).values()) >= 0.8 * sum((a | b).values()) if a and b else not a and not b and (texts[i] or "") == (texts[j] or "")
            if alike and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))
    assert sum(r.kept for r in found) == len(set(group))


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(2)
    for _ in range(30):
        lengths = draw.integers(1, 30, 8)
        symbols = draw.integers(1, 4, lengths.sum())
        phrases, sizes = draw.integers(1, 5, (20, 4)), draw.integers(1, 5, 20)
        found = FmIndex(symbols, lengths).locate(phrases, sizes)
        ends = np.repeat(np.cumsum(lengths), lengths)
        expected = {
            (p, k) for p in range(20) for k in range(len(symbols))
            if k + sizes[p] <= ends[k] and (symbols[k : k + sizes[p]] == phrases[p, : sizes[p]]).all()
        }
        assert sorted(zip(*(x.tolist() for x in found))) == sorted(expected)


def test_benchmark_search_in_one_or_more_passes(spark):
    documents = table(spark, ["a b c " * 6, "x", "x y x y x", None, ""])
    benchmark = spark.createDataFrame(
        [("p", "a b c " * 4), ("q", "X"), (None, "y x"), ("r", ""), ("s", None), ("t", "b c a")], "item_id string, text string"
    )
    for characters in (10**6, 8):
        found = {r.doc_id: r for r in decontamination.find_benchmark(documents, benchmark, pass_characters=characters).collect()}
        assert [[tuple(s) for s in found[k].spans] for k in range(5)] == [[(0, 18)], [(0, 1)], [(0, 5)], [], []]
        assert [found[k].items for k in range(5)] == [["p", "t"], ["q"], ["q"], [], []]
    assert not any(r.spans for r in decontamination.find_benchmark(documents, benchmark.limit(0)).collect())


def test_mix_meets_targets(spark):
    texts = ["w " * n for n in (700, 3, 0, 1500, 40, 900, 260)] + [None]
    documents = table(spark, texts, ["a", "a", "a", "b", "c", None, "b", None])
    mixed = mixing.mix_sources(documents)
    found = mixing.words_taken(mixed).collect()
    taken = collections.Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    assert len(found) == 8
    assert all(abs(taken[r.source] - r.target) <= 1 for r in found)
    again = {r.doc_id: r.taken for r in mixing.words_taken(mixing.mix_sources(documents.repartition(3))).collect()}
    assert sum(again.values()) == sum(taken.values())
    assert mixing.source_targets([10, 100, 100], [5, 2, 1]) == [30, 120, 60]


def test_shards_of_every_stretch_add_up_to_the_totals():
    totals = [9_000, 5, 0, 41_234]
    stretches = mixing.proportional_stretches(totals, 4 * mixing.SHARD_SLOTS)
    assert stretches.sum(axis=0).tolist() == totals and (stretches >= 0).all()
    assert set(stretches[:-1].sum(axis=1).tolist()) == {4 * mixing.SHARD_SLOTS}
    before = np.zeros(4, np.int64)
    for shard in range(-(-sum(totals) // mixing.SHARD_SLOTS)):
        counts, found = mixing.shard_counts(shard, stretches, 4)
        assert found.tolist() == before.tolist()
        assert counts.sum() == min(mixing.SHARD_SLOTS, sum(totals) - before.sum())
        before += counts
    assert before.tolist() == totals
    assert mixing.proportional_stretches([], 10).shape == (0, 0)


def test_language_model_counts_and_total_probability(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choice(["The", "cat", "sat", "on", "mats"]) for _ in range(draw.randrange(30))) for _ in range(60)] + [None, "new Word"]
    held_out = F.col("doc_id") % 5 == 1
    found = {r.doc_id: r for r in language_model.score_texts(table(spark, texts), held_out).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = collections.Counter(w for k, t in enumerate(tokens) if k % 5 != 1 for w in t)
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for k, own in enumerate(tokens):
        assert math.isclose(found[k].base_score, sum(math.log10(counts[w] + 0.5) - total for w in own), rel_tol=1e-9)
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(w in counts for w in own))
        assert found[k].score < 0


def test_language_model_tells_words_of_a_class_apart_by_history(spark):
    texts = ["sail ariver", "fly driver"] * 500 + ["sail ariver", "fly driver", "sail driver", "fly ariver"]
    scores = {r.doc_id: r.score for r in language_model.score_texts(table(spark, texts), F.col("doc_id") >= 1000).collect()}
    assert scores[1000] + scores[1001] > scores[1002] + scores[1003] + 1


def test_quality_learns_from_statistics(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["some", "plain", "words", "here."]) + ("!!" if k % 3 == 0 else "") for _ in range(40)) for k in range(300)]
    documents = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 200)] + [(250, None)], "doc_id int, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, labels).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300))
    assert {r.score for r in quality.score_quality(documents, labels.limit(0)).collect()} == {0.5}
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns and kept.where("doc_id < 300").count() == 200
