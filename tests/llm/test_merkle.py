"""Hash trees and proofs against a plain recursion, on rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string, total int"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def way(levels, place):
    for level in levels[:-1]:
        first = place - place % 16
        yield level[first:place], level[place + 1:first + 16]
        place //= 16


def plain(rows, changed):
    """The expected result; rows are ``doc_id, source, lang, n_chars, text``."""
    def order(r):
        return (r[0] is not None, r[0] or 0, leaf(*r))

    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=order) for s in names]
    trees = [grow([leaf(*r) for r in g]) for g in groups]
    top = grow([t[-1][0] for t in trees])
    for k, (group, tree) in enumerate(zip(groups, trees, strict=True)):
        for place, r in enumerate(group):
            path = [*way(tree, place), *way(top, k)]
            folded = leaf(*r[:4], "changed") if r[0] in changed else tree[0][place]
            for before, after in path:
                folded = h(*before, folded, *after)
            yield (r[0], tree[0][place], tree[-1][0], top[-1][0], h(*[s for b, a in path for s in b + a]), folded, folded == top[-1][0])


@pytest.mark.parametrize("size", [1, 16, 17, 5000])
def test_proofs_equal_a_plain_tree(spark, size):
    rows = [(k, "hot", "en", k, f"text {k}") for k in range(size)]
    if size > 1:
        rows += [(k, f"source {k % 20}", None, None, "é") for k in range(40)] + [(None, None, None, None, None), (3, "hot", "en", 3, "text 3"), (3, "hot", "en", 3, "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = merkle.verify_documents(docs, F.col("doc_id").isin(2, 4500), F.lit("changed")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain(rows, {2, 4500}), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify_documents(docs, F.lit(True), F.col("text")).count() == 0
    assert merkle.build_manifest(docs.select("doc_id", "source", F.lit("00").alias("leaf"))).root() is None


def test_missing_nodes_are_the_smallest_set():
    assert merkle.missing_nodes(range(16), 16) == []
    assert merkle.missing_nodes(range(1, 16), 17) == [(0, 0), (1, 1)]
    # Two leaves of one run share its siblings, and two runs give each other's parent.
    assert merkle.missing_nodes([0, 1, 16], 40) == [(0, p) for p in [*range(2, 16), *range(17, 32)]] + [(1, 2)]
