"""Manifests against a plain tree over small made-up tables."""

from hashlib import sha256

import pytest

from chairside.llm.manifest import addresses, manifest
from tests.llm.rows import ODD, prose


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def up(nodes: list) -> tuple[str, list]:
    """The root over ``nodes`` and for each the (before, after) siblings of its path."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, w in enumerate(where):
            a = w // 8 * 8
            paths[i].append(("".join(nodes[a:w]), "".join(nodes[w + 1:a + 8])))
            where[i] = w // 8
        nodes = [h(*nodes[a:a + 8]) for a in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(rows: list) -> list:
    leaf = lambda doc_id, source, lang, n, text: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n, text)))
    trees: dict = {}
    for doc_id, source, lang, n, text, copy in rows:
        trees.setdefault(lang, []).append((doc_id if doc_id is not None else -1, leaf(doc_id, source, lang, n, text), leaf(doc_id, source, lang, n, copy), doc_id))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    parts = {k: up([x[1] for x in sorted(trees[k])]) for k in langs}
    root, tops = up([parts[k][0] for k in langs])
    for k, top in zip(langs, tops):
        for (_, own, copy, doc_id), path in zip(sorted(trees[k]), parts[k][1]):
            got = copy
            for before, after in path + top:
                got = h(before, got, after)
            yield doc_id, own, parts[k][0], root, h(*(b + a for b, a in path + top)), got, got == root


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_equals_a_plain_tree(spark, levels):
    texts = [*ODD, *(prose(s, 6) for s in range(590))]
    rows = [(i * 3 % 601, None if i % 5 else "s", ("de", None, "", "é")[min(i % 20, 3) if i < 60 else 0], len(t or ""), t, t if i % 4 else (t or "x").upper()) for i, t in enumerate(texts)]
    rows += [(7, "s", "en", 1, "a", "a"), (7, "s", "en", 1, "a", "b"), (None, None, "en", None, None, None), (8, "s", "lone", 1, "a", "a")]
    rows += [(k, "s", f"l{k}", 1, "a", "a") for k in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, copy string")
    key = lambda r: tuple(map(str, r))
    got = sorted(map(tuple, manifest(table, "copy", levels).collect()), key=key)
    assert got == sorted(plain(rows), key=key)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string"
    (row,) = manifest(spark.createDataFrame([(1, None, None, None, "a", "x")], schema)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h()
    assert manifest(spark.createDataFrame([], schema)).count() == 0


def test_subtrees_lie_together():
    for levels in range(1, 6):
        places = addresses(levels)
        assert sorted(x for level in places for x in level.tolist()) == list(range(sum(8 ** k for k in range(levels))))
    top, middle, low = addresses(3)
    assert top.tolist() == [0] and middle[:2].tolist() == [1, 10] and low[:8].tolist() == list(range(2, 10))
