"""Embedding links, spelling groups and dataset manifests against brute force, on small odd tables."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwatch.llm import dataset_manifest, embedding_links, spelling_variants


def _components(nodes, linked):
    """The least node that links lead to, for each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def _vectors():
    """Made-up vectors: groups of near copies, a chain, exact copies, scaled copies and rows without a direction."""
    random = np.random.default_rng(5)
    rows = [list(map(float, random.normal(size=6))) for _ in range(60)]
    rows += [list(map(float, np.array(rows[i % 4]) + random.normal(size=6) * 0.1)) for i in range(60)]
    rows += [[math.cos(a / 4), math.sin(a / 4), 0.0, 0.0, 0.0, 0.0] for a in range(12)]
    rows += [rows[7]] * 20 + [[2e200 * x for x in rows[8]], [x * 1e-200 for x in rows[8]], rows[9][:3]]
    return rows, [None, [], [0.0] * 6, [1.0, None, 0.0], [math.nan] * 6, [math.inf, 1.0]]


@pytest.mark.parametrize("block_numbers", [1 << 19, 60])
def test_embedding_links(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(embedding_links, "BLOCK_NUMBERS", block_numbers)
    good, bad = _vectors()
    rows = [(i, v, "label") for i, v in enumerate([*good, *bad])]
    docs = spark.createDataFrame([*rows, (None, good[7], None)], "vec_id long, embedding array<double>, n_links string").repartition(3)
    unit = np.array([np.pad(np.array(v) / max(map(abs, v)), (0, 6 - len(v))) for v in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root = _components(range(len(good)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True)])
    want = {i: (int(near[i].sum()) - 1, root[i], root[i] == i) for i in range(len(good))}
    want |= {i: (0, i, True) for i in range(len(good), len(rows))} | {None: (0, None, True)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.link_embeddings(docs).collect()}
    assert got == want


def test_no_embeddings(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_links.link_embeddings(none).count() == 0


def _one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("cell_words", [4096, 20])
def test_spelling_groups(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", cell_words)
    random = np.random.default_rng(3)
    made_up = ["".join(random.choice(list("abceé"), random.integers(5, 8))) for _ in range(400)]
    words = {w: int(n) for w, n in zip(made_up, random.integers(3, 40, len(made_up)), strict=True)}
    words |= {"é" * 3000: 9, "é" * 3001: 3, "stressed": 5, "desserts": 50}
    rows = [*words.items(), ("abcd", 90), ("rarely", 2), (None, 7)]
    # Counts of a repeated word add up.
    table = spark.createDataFrame([(w, n - 1, "x") for w, n in rows] + [(w, 1, "y") for w, n in rows], "word string, n long, root string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_spellings(table).collect()}
    near = {w: [v for v in words if v != w and abs(len(v) - len(w)) < 2 and _one_edit(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ x2Y-x x", "a"), (2, None, "b"), (None, "", "c"), (1, "x", "d")], "doc_id long, text string, word string")
    got = sorted(map(tuple, spelling_variants.document_words(docs).collect()))
    assert got == [(1, "x", 1), (1, "x", 3), (1, "y", 1), (1, "ÉtÉ", 1), (1, "Été", 1)]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and for each leaf its siblings in order of the levels."""
    below, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            run = nodes[i - i % 8:i - i % 8 + 8]
            for leaf in members:
                siblings[leaf] += run[:i % 8] + run[i % 8 + 1:]
        starts = range(0, len(nodes), 8)
        nodes, below = [_hash(*nodes[i:i + 8]) for i in starts], [sum(below[i:i + 8], []) for i in starts]
    return nodes[0], siblings


@pytest.mark.parametrize("block_levels", [4, 1])
def test_manifest_and_verification(spark, monkeypatch, block_levels):
    """Made-up documents in languages of 150, 9, 8 and one rows, also without a language, id or text."""
    monkeypatch.setattr(dataset_manifest, "BLOCK_LEVELS", block_levels)
    langs = ["en"] * 150 + ["é"] * 9 + [None] * 8 + [""]
    rows = [(i, None if i % 5 == 0 else "src", lang, i, None if i % 7 == 0 else "Text é " * (i % 4) + str(i)) for i, lang in enumerate(langs)]
    rows += [(None, "src", "en", None, "Without an id"), (None, "src", "en", None, None)]
    schema = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
    docs = spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(5)
    leaf = {r: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows}
    by_lang = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf[r])) for lang in (None, "", "en", "é")}
    trees = {lang: _tree([leaf[r] for r in found]) for lang, found in by_lang.items()}
    root, tops = _tree([subroot for subroot, _ in trees.values()])
    want = {leaf[r]: (r[0], trees[lang][0], root, _hash(*siblings, *top))
            for (lang, found), top in zip(by_lang.items(), tops, strict=True) for r, siblings in zip(found, trees[lang][1], strict=True)}

    manifest = dataset_manifest.dataset_manifest(docs).persist()
    got = manifest.select("leaf", "doc_id", "subroot", "root", dataset_manifest.witness_hash()).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert all(r.verified for r in dataset_manifest.verify_documents(docs, manifest).collect())
    # Made-up damage: one text changed, one document lost, one added.
    damaged = docs.withColumn("text", F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text"))).where("not doc_id <=> 4").union(
        spark.createDataFrame([(999, None, "en", 1, "new", "x")], schema))
    checked = dataset_manifest.verify_documents(damaged, manifest).where("not verified").collect()
    assert {(r.doc_id, r.folded_root is None) for r in checked} == {(3, False), (4, True)}
    manifest.unpersist()


def test_manifests_of_one_and_no_document(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    row = dataset_manifest.dataset_manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert row.leaf == row.subroot == row.root == _hash("1:1----") and row.witness == []
    assert dataset_manifest.dataset_manifest(spark.createDataFrame([], schema)).count() == 0
