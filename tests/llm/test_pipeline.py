"""The corpus pipeline, stage by stage, on a small landing directory."""

import collections

import corpus_pipeline


def test_stages_keep_one_clean_document_of_each_group(spark, tmp_path):
    def prose(k, n=60):
        return " ".join(f"word{(k * 7919 + i * i) % 1009}." if i % 9 == 8 else f"word{(k * 7919 + i * i) % 1009}" for i in range(n))

    good = {k: prose(k) for k in range(0, 240)}
    # Made up for the test: text of low quality.
    bad = {k: "!!$$ ## " * (20 + k % 7) + str(k) for k in range(300, 420)}
    question = " ".join(f"question{i}" for i in range(12))
    copies = {500: good[3], 501: good[3].replace(" ", "  "), 502: prose(4, 59) + " changed", 503: f"{prose(900)} {question} {prose(901)}"}
    texts = good | bad | copies
    source = lambda k: "ab"[k % 2]
    tables = {
        "documents": spark.createDataFrame([(k, t, "en", source(k), len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(k, int(k in good), 0) for k in good | bad], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", question)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(good)
    taken, target = collections.Counter(), {}
    for k, row in found.items():
        assert row.size == len(texts[k].split()) and row.taken <= 3 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    total = sum(len(t.split()) for t in good.values())
    assert abs(target["a"] - total * 5 / 7) < 1e-6 and abs(target["b"] - total * 2 / 7) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 for s in "ab")
