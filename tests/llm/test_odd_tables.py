"""Every corpus operator on an empty table, and on nulls in all columns, repeated rows and columns named like its own."""

import pytest

from learnlytics.llm import licences, mixing, neighbours, packing, quality, repeats, simhash, toxicity
from learnlytics.llm.tokens import read_tokenizer

SCHEMA = ("doc_id long, text string, lang string, source string, fingerprint string, component_id int, size string, "
          "copies int, target string, score string, row int, position int, n_words string, distance string, start string")
# Made-up rows: the first is repeated, the last is null throughout.
ROWS = [(1, "one two three", "en", "a"), (1, "one two three", "en", "a"), (2, "", None, "a"), (3, " \n\t ", "en", None), (None,) * 4]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, *[None] * 11) for row in ROWS], SCHEMA)


@pytest.mark.parametrize("operator", [
    quality.quality_verdicts, simhash.near_duplicates, mixing.mix_words, repeats.repeat_report,
    lambda docs: packing.pack(docs, read_tokenizer(), with_ids=False),
    lambda docs: toxicity.score_held_out(docs, docs.selectExpr("doc_id", "cast(null as int) as toxic")),
], ids=["quality", "near_duplicates", "mixing", "repeats", "packing", "toxicity"])
def test_one_result_per_row(odd, operator):
    ids = [r.doc_id for r in operator(odd).select("doc_id").collect()]
    assert sorted(ids, key=str) == [1, 1, 2, 3, None]
    assert operator(odd.limit(0)).count() == 0


def test_searches_find_nothing(spark, odd):
    assert licences.license_notices(odd).count() == licences.license_notices(odd.limit(0)).count() == 0
    vectors = spark.createDataFrame([(None, None, 1), (1, None, 2), (2, [], 3), (3, [1.0, None], 4)], "vec_id long, embedding array<double>, rank int")
    assert neighbours.nearest(vectors, vectors).count() == neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
