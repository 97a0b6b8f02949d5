"""The Merkle manifest against a plain Python tree, on small made-up rows with odd ones among them."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starcast.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, tree int, path string, item int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    values = [row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build(nodes, fanout):
    """The root of nodes, and for each node its siblings as (before, after) per level."""
    paths, held, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        runs = range(0, len(level), fanout)
        for start in runs:
            for k in range(start, min(start + fanout, len(level))):
                for i in held[k]:
                    paths[i].append(("".join(level[start:k]), "".join(level[k + 1 : start + fanout])))
        held = [sum(held[s : s + fanout], []) for s in runs]
        level = [digest(*level[s : s + fanout]) for s in runs]
    return level[0], paths


def expected(rows, fanout):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        ordered = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[g] = ordered, *build([leaf_of(r) for r in ordered], fanout)
    root, tops = build([trees[g][1] for g in order], fanout)
    out = []
    for g, top in zip(order, tops):
        ordered, subroot, paths = trees[g]
        out += [(r[0], leaf_of(r), subroot, root, tuple(p + top)) for r, p in zip(ordered, paths)]
    return sorted(out, key=str)


def rows_of(sizes):
    rows = []
    for lang, n in sizes.items():
        for i in range(n):
            rows.append((len(rows) * 3, f"s{i % 4}", lang, i, "é" * (i % 5) + "text\n" * (i % 3)))
    rows.append((None, None, "en", None, None))
    rows += [rows[1]] * 2 + [(rows[1][0], "other", rows[1][2], 5, "")]
    return rows


@pytest.mark.parametrize("fanout,levels", [(2, 10), (2, 2), (3, 1)])
def test_manifest_equals_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = rows_of({"en": 37, None: 5, "de": 1, "éa": 8, "zz": 2})
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA).repartition(3)
    leaf = merkle.leaf_hash([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    got = merkle.manifest(docs, leaf, fanout=fanout).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple((p.before, p.after) for p in r.path)) for r in got), key=str) == expected(rows, fanout)


def test_altered_documents_fail_their_proof(spark, tmp_path):
    import zlib

    rows = [r for r in rows_of({"en": 40, "fr": 3})[:-4]] + [(1000, "s", "fr", None, "no length")]
    spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = {r[0]: r for r in expected(rows, 2)}
    text = {r[0]: r for r in rows}
    got = queries.manifest_proofs(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        _, leaf, subroot, root, path = want[r.doc_id]
        altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        node = leaf_of(text[r.doc_id], more=1) if altered else leaf
        for before, after in path:
            node = digest(before, node, after)
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == (leaf, subroot, root, digest(*(b + a for b, a in path)), node)
        assert r.verified == (node == root) == (not altered or text[r.doc_id][3] is None)
    assert {r.verified for r in got} == {True, False}


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(docs, merkle.leaf_hash([F.col("text")])).collect() == []
