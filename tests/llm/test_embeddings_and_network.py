"""Whitened embeddings against NumPy's eigenvectors, and the quality network on held-out made-up texts."""

import random

import numpy as np
import pytest

from starcast.llm import quality_network, queries, whitening, word_vectors
from starcast.llm.spectrum import SlicedSpectrum

SCHEMA = "vec_id long, embedding array<float>, whitened string, id int, vector string"


def vectors_frame(spark, vectors):
    odd = [None, [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1.0, 2.0], []]
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in enumerate([*vectors, *odd])], SCHEMA)


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1e-3, 0], [4, 4 - 1e-9, 3, 2, 1, 0.5], [1, 1, 1, 1, 1, 1], [7, 0, 0, 0, 0, -3]])
def test_spectrum_finds_equal_and_close_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = SlicedSpectrum(matrix).leading(4)
    np.testing.assert_allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * 10)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)


def test_spectrum_of_large_matrix_equals_numpy():
    a = np.random.default_rng(2).normal(size=(300, 200))
    matrix = a.T @ a
    values, vectors = np.linalg.eigh(matrix)
    found, directions = SlicedSpectrum(matrix).leading(8)
    np.testing.assert_allclose(found, values[::-1][:8], rtol=1e-12)
    np.testing.assert_allclose(np.abs(np.sum(directions * vectors.T[::-1][:8], axis=1)), 1, atol=1e-12)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(80, 6)) * [0.5, 0.4, 0.3, 0.2, 0.1, 0]).astype(np.float32)
    vectors[:3] = vectors[0]
    docs = vectors_frame(spark, vectors.tolist())
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100000
    n, sums = len(x), x.sum(axis=0)
    model = whitening.fit(docs, components=8)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(model.values) == 5, "the dimension without variance has no component"
    np.testing.assert_allclose(model.values, values[::-1][:5], rtol=1e-12)
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    whitened = whitening.whiten(docs, model)
    got = {r.vec_id: r for r in whitened.collect()}
    assert sorted(got) == list(range(80))
    found = np.array([got[i].whitened for i in range(80)])
    np.testing.assert_allclose(found * np.sign(found[5] * want[5]), want, atol=1e-9)
    assert [got[i].deviation for i in range(80)] == [int(sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums))) for row in x]
    assert whitening.identity_error(whitened) < 1e-9


def test_products_are_exact_for_huge_entries():
    x = np.array([[1 << 40, 3], [-(1 << 41), 5]], np.int64)
    assert whitening._products(x).tolist() == [[(1 << 80) + (1 << 82), 3 * (1 << 40) - 5 * (1 << 41)], [3 * (1 << 40) - 5 * (1 << 41), 34]]


@pytest.mark.parametrize("vectors", [[], [[1.0] * 6]])
def test_whitening_without_variance_gives_no_components(spark, vectors, tmp_path):
    docs = vectors_frame(spark, vectors).filter("vec_id < 1 or embedding is null")
    docs.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def made_up_texts(rng, n):
    """Plain texts (label 1), and texts with marks on every word or one word again and again (label 0)."""
    common = ["the", "of", "and", "to", "in", "is"]
    out = []
    for i in range(n):
        words = [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("abdeghilmnorst") for _ in range(rng.randint(3, 8))) for _ in range(rng.randint(40, 120))]
        kind = i % 4
        if kind == 0:
            words = [w + rng.choice(["###", "&&&"]) for w in words]
        if kind == 1 and i % 8 == 1:
            words = [words[0]] * len(words)
        out.append((" ".join(words), 0 if kind == 0 or (kind == 1 and i % 8 == 1) else 1))
    return out


def test_quality_network_on_held_out_texts(spark, tmp_path):
    texts = made_up_texts(random.Random(5), 600)
    rows = [(i, t, "x", None) for i, (t, _) in enumerate(texts)] + [(9000, None, "x", 1), (9001, " \n", "x", 1), (9002, "word " * 200_000, "x", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, quality string, id int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, y) for i, (_, y) in enumerate(texts)] + [(9000, None), (None, 1), (77777, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in queries.network_quality_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    apart = [(got[i].predicted, y) for i, (_, y) in enumerate(texts) if got[i].held_out]
    assert len(apart) > 80 and np.mean([p == y for p, y in apart]) > 0.95


def test_quality_network_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    labels = spark.createDataFrame([], "id long, quality int")
    network = quality_network.train(labels, docs)
    assert [r.quality for r in quality_network.score(docs, network, id_column="id").collect()] == [0.5, 0.5]
    assert not word_vectors.train(docs.limit(0)).any()


def test_context_vectors_do_not_depend_on_the_chunks(spark, monkeypatch):
    docs = spark.createDataFrame([(t,) for t, _ in made_up_texts(random.Random(6), 20)], "text string")
    whole = word_vectors.train(docs)

    from starcast.llm.words import find_words
    import pyarrow as pa

    words = find_words(pa.array([r.text for r in docs.collect()]), lower=False)
    sums = []
    for chunk in (1 << 17, 7):
        monkeypatch.setattr(word_vectors, "_CHUNK", chunk)
        total = np.zeros(word_vectors.ROWS * word_vectors.SIZE, np.int64)
        word_vectors._add_contexts(words, total)
        sums.append(total)
        np.testing.assert_allclose(word_vectors.pool(words, whole), word_vectors.pool(words, whole))
    np.testing.assert_array_equal(*sums)
