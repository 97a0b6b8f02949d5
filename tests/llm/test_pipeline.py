"""The corpus pipeline on a small made-up corpus: which documents survive, with columns of any name."""

import random

import corpus_pipeline


def words(rng, n):
    return " ".join("".join(rng.choice("abdegiklmnorstuv") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_surviving_documents(spark, tmp_path):
    rng = random.Random(8)
    note, item = words(rng, 12), words(rng, 25)
    texts = {i: words(rng, 60) + "\n" + note for i in range(40)}
    # "blorgan" and "vextish" stand for insults in this made-up language.
    texts |= {i: f"{words(rng, 30)} {rng.choice(['blorgan', 'vextish'])} {words(rng, 20)}" for i in range(100, 140)}
    copied = [words(rng, 80) for _ in range(2)]
    texts |= {i: copied[i % 2] + "\n" + note for i in range(200, 230)}
    texts |= {300: f"{words(rng, 30)} {item} {words(rng, 30)}", 301: None, 302: "", None: "a text without an id"}
    rows = [(i, t, "en", "s", None if t is None else len(t), 0.9, 5, "x") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, toxicity double, n_dropped_lines int, id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 140)) for i in texts if i is not None and (i < 30 or 100 <= i < 130)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ids = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(ids) == {*range(40), 200, 201, 301, 302, None}
    assert ids[301] == ids[302] == 0
    kept = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == [c.split(" ")[0] for c in schema.split(", ")]
