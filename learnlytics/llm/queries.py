"""Runnable jobs over a folder of corpus tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm import (
    clustering,
    lattice,
    licences,
    merkle,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from learnlytics.llm.store import shuffle_files_removed, table
from learnlytics.llm.tokens import read_tokenizer
from learnlytics.session import new_run_dir


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_words(table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), read_tokenizer(), max_tokens=2048, with_ids=False)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold for each."""
    path = new_run_dir(spark, "tokens")
    with shuffle_files_removed(spark):
        token_files.write_token_files(table(spark, data_dir, "documents"), path, read_tokenizer())
    return token_files.read_token_files(spark, path, with_ids=False)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: shingles of four words, at most four differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that occur more than once."""
    return repeats.repeat_report(table(spark, data_dir, "documents"), min_bytes=200)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether it is kept: base rules, then outliers of its language and source."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, from labels of two thirds of them."""
    return toxicity.score_held_out(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents, with their family."""
    return licences.license_notices(table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, after ten rounds."""
    return clustering.cluster(table(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash-tree proof of each document, checked after the capitals of every fifth text were changed to small letters."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return merkle.verify_documents(table(spark, data_dir, "documents"), changed, lower)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return lattice.score_texts(table(spark, data_dir, "documents"), held_out)
