"""Manifest proofs against trees built node by node."""

import hashlib

import pytest

from quarry.llm.manifest import build_manifest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return _sha("".join(values))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _rows():
    langs = ["en"] * 11 + ["é"] * 4 + [None] * 3 + ["", "fr"]
    rows = [(i * 7 % 20, "s", lang, i, f"text {i}", "x", "y") for i, lang in enumerate(langs)]
    return [*rows, (None, None, None, None, None, "x", "y"), rows[0], rows[0]]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_every_row_leads_to_the_root(spark, levels):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[2], []).append(_leaf(row))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: _root(leaves) for lang, leaves in trees.items()}
    root = _root([subroots[lang] for lang in order])
    got = verify(build_manifest(docs, page_levels=levels), docs).collect()
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((_leaf(row), subroots[row[2]]) for row in rows)
    assert {(r.root, r.folded_root, r.verified) for r in got} == {(root, root, True)}


def test_changed_and_unknown_rows_are_not_verified(spark):
    rows = _rows()[:20]
    made = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = [(*rows[0][:3], 99, *rows[0][4:]), rows[1], (777, *rows[2][1:])]
    got = {r.doc_id: r for r in verify(made, spark.createDataFrame(changed, SCHEMA)).collect()}
    assert {i: r.verified for i, r in got.items()} == {rows[0][0]: False, rows[1][0]: True, 777: False}
    assert got[rows[0][0]].leaf == _leaf(rows[0]) and got[777].leaf is None


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    made = build_manifest(empty)
    assert made.root is None and verify(made, empty).collect() == []
