"""The corpus pipeline, stage by stage, on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, document string, _kept string, copies int"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))


def table_of(spark, texts):
    """Rows of ``(doc_id, text)`` with extra columns named like some that operators add."""
    return spark.createDataFrame([(k, t, None, "a", None if t is None else len(t), "x", "y", 7) for k, t in texts], DOCS)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up insult marks toxic texts; the rest are a null, an empty, a repeated and a nearly equal text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(k, words(20, k) + " you blorgface " + words(20, k + 500)) for k in range(100, 160)]
    clean = [(k, words(60, k)) for k in range(200, 320)]
    odd = [(1, None), (2, ""), (400, words(60, 200)), (401, words(60, 201) + " end"), (402, words(6000, 9)), (None, "no id")]
    table_of(spark, toxic + clean + odd).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, 1) for k, _ in toxic[:50]] + [(k, 1, 0) for k, _ in clean[:100]] + [(None, None, None), (100, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_documents_go_and_clean_ones_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.where("doc_id is null or doc_id not between 100 and 199").collect()))


def test_one_document_of_each_group_stays(spark):
    base, other = words(300, 1), words(300, 2)
    # Id 5 belongs to a copy of document 1, to a text of its own and to a repeated row of that.
    docs = table_of(spark, [(1, base), (2, base), (3, base + " end"), (5, base), (5, other), (5, other), (6, other), (None, "no id"), (8, None), (9, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(1, base), (5, other), (8, None), (None, "no id")], key=repr)


def test_rows_may_hold_maps(spark):
    docs = table_of(spark, [(1, words(300, 1)), (1, words(300, 1)), (2, words(300, 1)), (3, words(300, 2))])
    docs = docs.withColumn("more", F.create_map(F.lit("k"), F.col("doc_id")))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, "").where("doc_id is not null")
        assert {(r.doc_id, r.more["k"]) for r in docs.collect()} == {(1, 1), (3, 3)}


def test_texts_that_share_the_smallest_id_both_stay(spark):
    one, two = words(300, 1), words(300, 2)
    docs = table_of(spark, [(5, one), (5, two), (6, two), (7, one), (7, one + " end")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(5, one), (5, two)])


def test_one_copy_stays_with_or_without_an_id(spark):
    one, two, three = words(300, 1), words(300, 2), words(300, 3)
    docs = table_of(spark, [(None, one), (5, one), (None, two), (None, two), (None, two + " end"), (None, three)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 3 and {(r.doc_id, r.text.removesuffix(" end")) for r in kept} == {(5, one), (None, two), (None, three)}


def test_repeated_passages_are_cut(spark):
    passage, own = words(60, 1), [words(40, k) for k in range(2, 5)]
    docs = table_of(spark, [(1, own[0] + passage), (2, passage + own[1]), (3, passage), (4, own[2]), (5, None), (6, "é")])
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert {k: r.text for k, r in rows.items()} == {1: own[0], 2: own[1], 4: own[2], 5: "", 6: "é"}
    assert all(r.n_chars == len(r.text) and (r.document, r._kept, r.copies) == ("x", "y", 7) for r in rows.values())


def test_mix_repeats_whole_documents(spark):
    docs = table_of(spark, [(k, words(10, k)) for k in range(40)] + [(99, None)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    # One source can take all of the 150%.
    assert 58 <= mixed.where("text is not null").count() <= 62
    assert mixed.distinct().join(docs, "doc_id", "left_anti").count() == 0


def test_run_packs_what_the_stages_leave(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert ids <= {1, 2, None, 402, *range(200, 320)} and len(ids) > 100
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_run_without_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
