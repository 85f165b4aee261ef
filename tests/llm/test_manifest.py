"""The Merkle manifest against one built in plain Python.  All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import manifest

ROW = "doc_id bigint, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root, and for each node its siblings' digests and the steps that lead up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(place):
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            paths[k].append((run[:at % 3], run[at % 3 + 1:]))
            place[k] = at // 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def plainly(rows, copies):
    groups = {}
    for k, row in enumerate(rows):
        groups.setdefault(row[1], []).append(k)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(groups[name], key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf(rows[k])))
        trees[name] = own, *climb([leaf(rows[k]) for k in own])
    root, above = climb([trees[name][1] for name in names])
    out = []
    for name, high in zip(names, above, strict=True):
        own, subroot, paths = trees[name]
        for k, low in zip(own, paths, strict=True):
            node = leaf(copies[k])
            for left, right in low + high:
                node = digest(*left, node, *right)
            proof = digest(*[x for left, right in low + high for x in left + right])
            out.append((rows[k][0], leaf(rows[k]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 4], [1, 2, 10, 28], [1500, 1, 729, 730, 5]])
def test_equals_a_plain_tree(spark, sizes):
    names = [None, "", "b", "é", "~"]
    rows = [(None if k == 3 else 1000 * g + k * 7 % n, names[g], None if k % 5 else "en", k, None if k % 4 == 1 else f"line {k}\n" * (k % 3))
            for g, n in enumerate(sizes) for k in range(n)]
    copies = [(*row[:4], row[4] and row[4].replace("\n", "")) if (row[0] or 0) % 2 else row for row in rows]
    docs = spark.createDataFrame([(*row, copy, "x") for row, copy in zip(rows, copies, strict=True)],
                                 f"{ROW}, copy struct<{ROW}>, place string")
    assert sorted(map(tuple, manifest.verified_copies(docs).collect()), key=str) == plainly(rows, copies)


def test_empty_table(spark):
    docs = spark.createDataFrame([], ROW)
    assert manifest.manifest(docs).count() == 0
    assert manifest.verified_copies(docs.withColumn("copy", F.struct(*docs.columns))).count() == 0
