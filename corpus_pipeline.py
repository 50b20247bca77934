"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``.  Its result is written
and read again before the next stage starts, so an interrupted run repeats one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm import mixing, packing, repeats, simhash, toxicity
from learnlytics.llm.store import save, table
from learnlytics.llm.tokens import read_tokenizer


def _names(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def _folded(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as ``document``, where their names can't clash with those an operator adds."""
    return docs.select(F.struct(*[c for c in _names(docs) if c != "`text`"]).alias("document"), "text")


def _unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*["text" if c == "text" else F.col("document").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn from all labels, then drop every document scored as toxic; without labels, none is."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    return _unfolded(toxicity.score(_folded(docs), model).where("not _toxic"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest ``doc_id``, and one of its repeated rows.

    Texts are grouped by themselves, so different ones that share a ``doc_id`` are judged one by one.  A row without a
    ``doc_id`` stays only if no row of its group has one.
    """
    key = F.xxhash64("text").alias("text_key")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("text_key"), F.col("component_id").alias("group")).distinct()
    rows = save(docs.groupBy("doc_id", key).agg(F.count("*").alias("n")).join(groups, "text_key"), "grouped-texts")
    first = rows.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "text_key", "n")).alias("first")).select("first.*")
    first = save(first, "first-of-groups")

    def same(chosen: DataFrame) -> Column:
        return (F.xxhash64(docs["text"]) == chosen["text_key"]) & docs["doc_id"].eqNullSafe(chosen["doc_id"])

    # Few rows go, as a rule, so these are looked up rather than those that stay.
    single = first.where("n = 1")
    gone = rows.join(single, (rows["text_key"] == single["text_key"]) & rows["doc_id"].eqNullSafe(single["doc_id"]), "left_anti")
    alone = docs.join(gone, same(gone), "left_anti").select(*_names(docs))
    repeated = first.where("n > 1")
    chosen = docs.join(repeated, same(repeated)).select(
        repeated["text_key"], F.struct(*[docs[c] for c in _names(docs)]).alias("document")).groupBy("text_key").agg(
            F.min_by("document", F.to_json("document")).alias("document"))  # maps have no order, their JSON has
    return alone.union(chosen.select("document.*"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur more than once; a document that loses all its text goes.

    Null texts come out empty.
    """
    left = repeats.remove_repeats(_folded(docs), min_bytes=200, as_text=True).where("_kept <> '' or size(_spans) = 0")
    left = _unfolded(left.select("document", F.col("_kept").alias("text")), docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources says."""
    rows = docs.select(F.struct(*_names(docs)).alias("document"), "doc_id", "source", mixing.word_count("text").alias("size"))
    taken = mixing.mix(rows).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens."""
    # A small cache of words leaves the workers' memory to the stages of the next run.
    return packing.pack(docs, read_tokenizer(), cached_words=150_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
