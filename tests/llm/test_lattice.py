"""Lattice probabilities against a sum over all segmentations, on words and texts made up for the tests."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import lattice

PIECES = {"▁": -2.0, "▁a": -1.0, "a": -1.5, "b": -2.5, "ab": -2.0, "▁ab": -3.0, "ba": -2.2}


def all_paths(text):
    """The summed weight of all ways to cut ``text`` into pieces; other characters count by bytes."""
    if not text:
        return 1.0
    total = sum(math.exp(w) * all_paths(text[len(p):]) for p, w in PIECES.items() if text.startswith(p))
    return total if text[0] in PIECES else total + math.exp(min(PIECES.values()) * len(text[0].encode())) * all_paths(text[1:])


@pytest.mark.parametrize("word", ["a", "ab", "abab", "babaab", "xaé"])
def test_all_segmentations_count(word):
    assert lattice.Lattice(PIECES).log_probability(word) == pytest.approx(math.log(all_paths("▁" + word)))


def test_long_words_stay_finite():
    assert -1e6 < lattice.Lattice(PIECES).log_probability("ab" * 50_000) < -1e4


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice, "COMMON", 2)  # so that most words take the join
    texts = {0: "a b ab", 1: "A ab  ab\nba", 2: None, 3: "", 4: "ab " * 300, 5: "Ä bb a", 6: " \t ", 7: "a b ab"}
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(None, "bb", "x"), (7, "a b ab", "x")], "doc_id long, text string, score string")
    rows = [*texts.items(), (None, "bb"), (7, "a b ab")]
    held = {0, 5}
    tokens = [(k, [*(t or "").encode().lower().split(), None]) for k, t in rows]
    counts = collections.Counter(w for k, words in tokens if k not in held for w in words)
    total, distinct = sum(counts.values()), len(counts)
    once = max(1, sum(n == 1 for w, n in counts.items() if w))
    model = lattice.Lattice(PIECES)

    def expected(k, words):
        spelled = {w: math.exp(model.log_probability(w.decode()) if w else model.end) for w in words}
        return (k, k in held, len(words), sum(counts[w] > 0 for w in words), total,
                *[round(x, 6) for x in (sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words),
                                        sum(math.log10((counts[w] + once * spelled[w]) / (total + once)) for w in words),
                                        sum(math.log10(spelled[w]) for w in words))])

    found = [tuple(round(x, 6) if isinstance(x, float) else x for x in r)
             for r in lattice.score_texts(df, F.col("doc_id").isin(*held), PIECES).collect()]
    assert sorted(found, key=str) == sorted((expected(*r) for r in tokens), key=str)
    assert lattice.score_texts(df.limit(0), F.lit(False), PIECES).count() == 0


def test_vocabulary_is_a_distribution():
    assert sum(math.exp(w) for w in lattice.read_pieces().values()) == pytest.approx(1)
