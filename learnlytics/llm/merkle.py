"""Hash trees over a dataset: one root digest that changes with any row, and proofs for single rows.

Rows are leaves.  Each source has a tree, whose leaves ascend by ``doc_id``, and the roots
of these trees are the leaves of a last one.  A node is the digest of up to 16 nodes below it.

Proofs are made for blocks of neighbouring leaves.  A block lists the nodes that its proofs need
and its own leaves don't give (each once), fetches them in one join, derives all nodes
in between, and writes out the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import save

#: Nodes below one node.
FAN = 16
#: Levels that one task derives from its block of leaves or nodes, and how many these are.
STEP = 3
BLOCK = FAN**STEP
#: The tree over all sources; those of the sources follow.
TOP = 0

NODES = "tree long, total long, level int, place long, digest binary"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def depth(total: int) -> int:
    """Levels above ``total`` leaves."""
    levels = 0
    while total > 1:
        total, levels = -(-total // FAN), levels + 1
    return levels


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the values' lengths in bytes and texts, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def missing_nodes(leaves: Iterable[int], total: int) -> list[tuple[int, int]]:
    """``(level, place)`` of all nodes that the proofs of some leaves need and these leaves don't give."""
    known, level, missing = set(leaves), 0, []
    while total > 1:
        runs = {place // FAN for place in known}
        needed = {place for run in runs for place in range(FAN * run, min(FAN * run + FAN, total))}
        missing += [(level, place) for place in sorted(needed - known)]
        known, total, level = runs, -(-total // FAN), level + 1
    return missing


def _parents(nodes: dict[int, str]) -> dict[int, str]:
    """The nodes one level up, of runs given whole."""
    runs: dict[int, list[str]] = {}
    for place in sorted(nodes):
        runs.setdefault(place // FAN, []).append(nodes[place])
    return {run: digest("".join(below)) for run, below in runs.items()}


def _numbered(rows: DataFrame, order: list[str], group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows sorted across all tasks, and how to turn ``position`` into a place within the group, by ``group, task``."""
    group = group or []
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    ordered = save(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("position", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("task", F.shiftright("position", 33))
    parts = ordered.groupBy(*group, "task").agg(F.count("*").alias("n"), F.min("position").alias("first"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return ordered, parts.select(*group, "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                                 F.sum("n").over(whole).alias("total"))


def _derive(group: pa.Table) -> pa.Table:
    """The nodes up to STEP levels above a block of nodes."""
    tree, total, level = (group[c][0].as_py() for c in ("tree", "total", "level"))
    nodes = {p: d.hex() for p, d in zip(group["place"].to_pylist(), group["digest"].to_pylist(), strict=True)}
    found = []
    for up in range(level + 1, min(level + STEP, depth(total)) + 1):
        nodes = _parents(nodes)
        found += [(up, place, bytes.fromhex(node)) for place, node in nodes.items()]
    levels, places, digests = zip(*found, strict=True) if found else ((), (), ())
    return pa.table([pa.array([tree] * len(found), pa.int64()), pa.array([total] * len(found), pa.int64()),
                     pa.array(levels, pa.int32()), pa.array(places, pa.int64()), pa.array(digests, pa.binary())],
                    names=["tree", "total", "level", "place", "digest"])


def _interior(leaves: DataFrame) -> DataFrame:
    """All nodes above leaves given as NODES."""
    levels = depth(leaves.agg(F.max("total")).first()[0] or 0)
    nodes, found = leaves, leaves.limit(0)
    for level in range(0, levels, STEP):
        nodes = save(nodes.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(_derive, NODES), "tree-nodes")
        found = found.union(nodes)
        nodes = nodes.where(F.col("level") == level + STEP)
    return found


@dataclass
class Manifest:
    """Leaves with their place in the tree of their source, and all nodes above them."""

    leaves: DataFrame
    nodes: DataFrame
    sources: int

    def root(self) -> str | None:
        """The digest of the whole dataset; none without rows."""
        top = self.nodes.where(F.col("tree") == TOP).orderBy(F.desc("level")).first()
        return top and top.digest.hex()


def build_manifest(rows: DataFrame) -> Manifest:
    """Trees over ``doc_id, source, leaf``; further columns stay with the leaves.

    Leaves of one source ascend by ``doc_id``, null first, and by ``leaf`` where ids repeat.
    Sources follow each other by their bytes, null first.
    """
    rows = save(rows.withColumn("leaf", F.unhex("leaf")), "leaves")
    ordered, parts = _numbered(rows, ["doc_id", "leaf"], ["source"])
    sources, source_parts = _numbered(parts.select("source").distinct(), ["source"])
    sources = sources.join(F.broadcast(source_parts), "task").select(
        F.col("source").alias("of"), (F.col("position") + F.col("shift")).alias("source_place"), F.col("total").alias("sources"))
    parts = save(parts.join(sources, F.expr("source <=> of")).select("of", F.col("task").alias("of_task"), "shift", "total", "source_place"), "leaf-places")
    leaves = ordered.join(parts, F.expr("source <=> of and task = of_task")).withColumns(
        {"tree": F.col("source_place") + 1, "place": F.col("position") + F.col("shift")}).drop("of", "of_task", "position", "task", "shift", "source_place")
    leaves = save(leaves, "placed-leaves")
    trees = _interior(leaves.select("tree", "total", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest")))
    count = parts.select("source_place").distinct().count()
    single = leaves.where("total = 1").select("tree", F.col("leaf").alias("digest"))
    roots = trees.groupBy("tree").agg(F.max_by("digest", "level").alias("digest")).union(single)
    subroots = save(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("total"), F.lit(0).alias("level"),
                                 (F.col("tree") - 1).alias("place"), "digest"), "subroots")
    return Manifest(leaves, trees.union(subroots).union(_interior(subroots)), count)


def _list_missing(sources: int):
    def list_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                own = missing_nodes(range(row["first"], row["last"] + 1), row["total"])
                top = missing_nodes([row["tree"] - 1], sources)
                found += [(row["tree"], row["block"], tree, *node) for tree, nodes in ((row["tree"], own), (TOP, top)) for node in nodes]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*found, strict=True) if found else [()] * 5, [pa.int64()] * 3 + [pa.int32(), pa.int64()], strict=True)],
                names=["tree", "block", "of", "level", "place"])

    return list_missing


def _expand(sources: int):
    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        """The proofs of a block's leaves, and the root that each claimed leaf leads to."""
        if not len(leaves):
            return pa.schema([]).empty_table()
        tree, total = leaves["tree"][0].as_py(), leaves["total"][0].as_py()
        given: dict[tuple[int, int], dict[int, str]] = {}
        for of, level, place, node in zip(*[fetched[c].to_pylist() for c in ("of", "level", "place", "digest")], strict=True):
            given.setdefault((of, level), {})[place] = node.hex()

        def levels(of: int, nodes: dict[int, str], size: int) -> list[dict[int, str]]:
            found = []
            for level in range(depth(size) + 1):
                nodes = nodes | given.get((of, level), {})
                found.append(nodes)
                nodes = _parents(nodes)
            return found

        places = leaves["place"].to_pylist()
        own = levels(tree, {p: d.hex() for p, d in zip(places, leaves["leaf"].to_pylist(), strict=True)}, total)
        subroot = own[-1][0]
        top = levels(TOP, {tree - 1: subroot}, sources)
        root = top[-1][0]

        def siblings(nodes: dict[int, str], place: int) -> tuple[str, str]:
            first = place - place % FAN
            return ("".join(nodes[p] for p in range(first, place)),
                    "".join(nodes[p] for p in range(place + 1, first + FAN) if p in nodes))

        @cache
        def path(kind: bool, level: int, place: int) -> tuple[tuple[str, str], ...]:
            """What stands before and after a node in its run, and so on up to the root."""
            nodes = own if kind else top
            if level < len(nodes) - 1:
                return siblings(nodes[level], place), *path(kind, level + 1, place // FAN)
            return path(False, 0, tree - 1) if kind else ()

        rows = []
        for doc_id, place, claimed in zip(leaves["doc_id"].to_pylist(), places, leaves["claimed"].to_pylist(), strict=True):
            way = path(True, 0, place)
            folded = claimed.hex()
            for before, after in way:
                folded = digest(before + folded + after)
            rows.append((doc_id, own[0][place], subroot, root, digest("".join(b + a for b, a in way)), folded, folded == root))
        names = [c.split()[0] for c in PROOFS.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] + [pa.string()] * 5 + [pa.bool_()], strict=True)], names=names)

    return expand


def prove(manifest: Manifest) -> DataFrame:
    """A proof for each leaf, and whether it leads from the leaf's ``claimed`` digest to the root.

    ``manifest.leaves`` has ``claimed``, a leaf digest of the row as it is now.  Returns
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    """
    leaves = manifest.leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = leaves.groupBy("tree", "block").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("total").alias("total"))
    missing = blocks.mapInArrow(_list_missing(manifest.sources), "tree long, block long, of long, level int, place long")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = missing.join(nodes, ["of", "level", "place"])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand(manifest.sources), PROOFS)


def verify_documents(docs: DataFrame, changed: Column, text_now: Column) -> DataFrame:
    """Record ``doc_id, source, lang, n_chars, text`` in a manifest, then check rows whose text may have changed since.

    Where ``changed`` holds, the row is checked with ``text_now`` as its text, else as recorded.
    Null values count as values of their own.  Repeated rows are leaves each.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "source", row_digest(*columns, F.col("text")).alias("leaf"),
                       F.when(changed, F.unhex(row_digest(*columns, text_now))).alias("now"))
    manifest = build_manifest(rows)
    manifest.leaves = manifest.leaves.withColumn("claimed", F.coalesce("now", "leaf"))
    return prove(manifest)
