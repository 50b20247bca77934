"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies.  These are
added up over the source's documents in order of size; a random offset is added
once, and a document is taken once for every whole number its share crosses.
Ordering by size takes long and short documents alike in proportion, so the
words taken come near the source's target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import save

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target``.

    Sources in code-point order (null last) take ``weights`` in turn and divide
    ``share`` times the total size.  None gets over ``most`` times its own size; what
    exceeds it goes to the others by weight.  The level that each unit of
    weight then reaches is the largest of those found by taking the sources out
    one by one, those with the least room for their weight first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    kth = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), kth.cast("int")))
    room = F.col("source_size") * F.lit(float(most))
    everyone = Window.partitionBy()
    taken_out = Window.orderBy(room / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum(room).over(taken_out), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(taken_out), F.lit(0.0))
    levels = totals.withColumn("_level", left / weight_left)
    return levels.select("source", "source_size",
                         F.least(room, F.max("_level").over(everyone) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 42) -> DataFrame:
    """Decide how often each document is taken; ``docs`` has ``doc_id, source, size`` and any other columns.

    Returns the columns of ``docs`` with ``source_size, target, copies``.  The same
    rows and seed give the same copies whatever the partitioning.  Rows that
    share a ``doc_id`` count as documents of their own; a source without words
    gets no copies.
    """
    carried = docs.columns
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), "source",
                       F.coalesce("size", F.lit(0)).cast("long").alias("size"), "doc_id")
    # Sorted by source and size across all partitions; the written row numbers rise in that order.
    ordered = save(
        kept.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
        .withColumn("position", F.monotonically_increasing_id()), "mix-order")
    task = F.shiftright("position", 33).alias("task")
    parts = ordered.groupBy("source", task).agg(F.count("*").alias("n"), F.min("position").alias("first"))
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    targets = save(source_targets(ordered, weights, share, most), "mix-targets")
    parts = parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("of"), "task", (F.col("before") - F.col("first")).alias("shift"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(float(1 << 53))
    nth = F.col("position") + F.col("shift")
    copies = F.floor((nth + 1) * rate + offset) - F.floor(nth * rate + offset)
    return (
        ordered.join(parts, F.expr("source <=> of and shiftright(position, 33) = task"))
        .select("row.*", "source_size", "target", copies.cast("long").alias("copies"))
    )


def mix_words(docs: DataFrame) -> DataFrame:
    """The mix of ``doc_id, source, text`` with sizes in words: what each document adds to its source's target."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def word_count(column: str):
    """Words between white space in a text column; none in a null text."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")
