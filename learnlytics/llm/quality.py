"""Rejecting documents whose statistics are outliers for their language and source.

Each document gives a vector of four transformed statistics.  Per language and
source, the minimum covariance determinant finds the centre and spread of the
three quarters of documents that lie closest together, so junk can't hide by
shifting the average; documents beyond a Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.store import save

SYMBOLS = b"#*$%&|<>"
#: White space and the continuation bytes of UTF-8: what is left counts code points in words.
NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: A word's length counts by its logarithm; shares by their square root, which spreads small ones.
VECTOR = (
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "sqrt(n_dup_lines / greatest(n_words, 1))",
    "sqrt(n_repeat_words / greatest(n_words, 1))",
)
#: Spread below which differences in each statistic mean nothing.
TOLERANCE = (0.05, 0.03, 0.05, 0.11)
SIZE = len(VECTOR)


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of WINDOW words that occur more than once."""
    if len(words) <= WINDOW:
        return 0
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + values[k:k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    twice = twice[np.r_[True, twice[1:] != twice[:-1]]]
    starts = np.flatnonzero(twice[np.searchsorted(twice, windows).clip(max=len(twice) - 1)] == windows)
    return int(np.minimum(np.diff(starts), WINDOW).sum()) + WINDOW


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch["text"]:
            text = value.as_buffer().to_pybytes() if value.is_valid else b""
            words = text.split()
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            rows.append((len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
                         len(lines) - len(set(lines)), _repeated_words(words)))
        counts = zip(*rows, strict=True) if rows else [[]] * len(COUNTS)
        yield pa.record_batch([*[batch[c] for c in ("doc_id", "lang", "source")], *[pa.array(c, pa.int64()) for c in counts]],
                              names=["doc_id", "lang", "source", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the COUNTS of each whole text; words are parted by ASCII white space."""
    source = docs.select("doc_id", "lang", "source", F.col("text").cast("binary").alias("text"))
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return source.mapInArrow(_counts, f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, source string, {kinds}")


def _chi_square(x: float, freedom: int) -> float:
    """The distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _chi_square_point(p: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, freedom) < p else (low, middle)
    return high


def _estimates(share: float, pooled: float):
    """Centre and inverse covariance per group from its sums, ``pooled`` rows' worth of its language mixed in."""
    consistent = share / _chi_square(_chi_square_point(share, SIZE), SIZE + 2) if share < 1 else 1.0

    def estimate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            models = []
            for own, all_ in zip(part["own"], part["language"], strict=True):
                own, all_ = np.array(own, float), np.array(all_, float)
                sums = own + pooled * all_ / all_[0]
                centre = sums[1:SIZE + 1] / sums[0]
                spread = sums[SIZE + 1:].reshape(SIZE, SIZE) / sums[0] - np.outer(centre, centre)
                inverse = np.linalg.inv(consistent * spread + np.diag(np.square(TOLERANCE)))
                models.append([*centre, *inverse.ravel()])
            yield pd.DataFrame({"lang": part["lang"], "source": part["source"], "model": models})

    return estimate


def robust_outliers(vectors: DataFrame, share: float = 0.75, steps: int = 6, pooled: float = 50.0) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, to rows with ``lang, source, v`` (an array of SIZE doubles).

    Starting from all rows of a group, each step keeps the ``share`` closest to the
    present estimate and estimates anew, which never raises the determinant.  Small
    groups lean on their language: it counts as ``pooled`` more rows.  Null languages
    and sources are groups like others.
    """
    products = [f"v[{i}] * v[{j}]" for i in range(SIZE) for j in range(SIZE)]
    moments = [F.expr(f"sum({x})") for x in ("1D", *[f"v[{i}]" for i in range(SIZE)], *products)]
    centred = [f"(v[{i}] - model[{i}])" for i in range(SIZE)]
    distance = F.expr(" + ".join(f"model[{SIZE + SIZE * i + j}] * {centred[i]} * {centred[j]}" for i in range(SIZE) for j in range(SIZE)))
    same = "r.lang <=> m.lang and r.source <=> m.source"
    chosen = vectors
    for step in range(steps + 1):
        own = chosen.groupBy("lang", "source").agg(F.array(*moments).alias("own"))
        language = own.groupBy("lang").agg(F.array(*[F.sum(F.col("own")[k]) for k in range(len(moments))]).alias("language"))
        sums = own.alias("r").join(language.alias("m"), F.expr("r.lang <=> m.lang")).select("r.*", "language")
        models = save(sums.mapInPandas(_estimates(share if step else 1.0, pooled), "lang string, source string, model array<double>"), "estimates")
        measured = vectors.alias("r").join(models.alias("m"), F.expr(same)).select("r.*", distance.alias("distance"))
        if step < steps:
            bounds = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", share, 1000).alias("bound"))
            chosen = measured.alias("r").join(bounds.alias("m"), F.expr(same)).where("distance <= bound").select("r.*")
    return measured


def quality_verdicts(docs: DataFrame, outliers: float = 1e-6) -> DataFrame:
    """``doc_id``, the COUNTS, ``base_failed``, ``distance`` and ``kept`` for every row of ``doc_id, text, lang, source``.

    A document fails the base rules with fewer than 20 words, or more than 30% of them in
    repeated windows; such documents don't enter the estimates.  Of documents spread
    like the normal ones of their group, a share of ``outliers`` would be rejected.
    """
    counts = save(text_statistics(docs).withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")), "text-statistics")
    vectors = counts.where("not base_failed").withColumn("v", F.array(*[F.expr(x) for x in VECTOR]))
    measured = robust_outliers(vectors)
    columns = ["doc_id", *COUNTS, "base_failed"]
    bound = _chi_square_point(1 - outliers, SIZE)
    return measured.select(*columns, "distance", (F.col("distance") <= bound).alias("kept")).unionByName(
        counts.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
