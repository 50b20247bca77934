"""A toxicity classifier that doesn't react to which group a text mentions.

Logistic regression on the words of a text.  For every labelled text that names a
group, the name is swapped for others of its kind and the change in score is
penalised, so neutral mentions don't raise it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms for groups of people; those of one row can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrant", "refugee", "citizen", "foreigner"), ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "blind", "deaf", "autistic"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
PUNCTUATION = bytes.maketrans(b".,;:!?\"'()[]{}|/*$%&#<>=~_", b" " * 26)


def words_of(text: bytes | None) -> set[bytes]:
    return set((text or b"").lower().translate(PUNCTUATION).split())


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(words_of(v.as_buffer().to_pybytes() if v.is_valid else None)) for v in batch["text"]]
        yield pa.record_batch([batch["toxic"], pa.array([b" ".join(w) for w in words], pa.binary())], names=["toxic", "words"])


def _choose_words(texts: list[list[bytes]], labels: np.ndarray, most: int, least_texts: int) -> dict[bytes, int]:
    """The words whose presence differs most between the classes, and all identity terms."""
    seen: dict[bytes, list[int]] = {}
    for words, label in zip(texts, labels.tolist(), strict=True):
        for word in words:
            seen.setdefault(word, [0, 0])[label] += 1
    total = np.bincount(labels, minlength=2)
    common = [w for w, n in seen.items() if sum(n) >= least_texts]
    counts = np.array([seen[w] for w in common], float).reshape(-1, 2)
    share = counts.sum(1) / max(total.sum(), 1)
    surprise = np.abs(counts[:, 1] - total[1] * share) / np.sqrt(total[1] * share * (1 - share) + 1e-9 + 0.5)
    best = [common[k] for k in np.argsort(-surprise, kind="stable")[:most]]
    return {w: k for k, w in enumerate(dict.fromkeys([*best, *[t.encode() for row in IDENTITY_TERMS for t in row]]))}


def fit(texts: list[list[bytes]], labels: np.ndarray, most_words: int = 500, least_texts: int = 3,
        ridge: float = 0.02, swap_penalty: float = 1.0, steps: int = 300) -> tuple[dict[bytes, float], float]:
    """Weights of words and the intercept; without texts of both classes there are no weights.

    Minimises the mean log loss + ``ridge`` / n * |w|^2 + ``swap_penalty`` times the mean
    squared change of the score's logit over all swaps of identity terms.
    """
    total = np.bincount(labels, minlength=2)
    if not total.all():
        return {}, 6.0 if total[1] else -6.0
    index = _choose_words(texts, labels, most_words, least_texts)
    found = [[index[w] for w in words if w in index] for words in texts]
    row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    column = np.array([k for f in found for k in f], np.int64)
    swaps = np.zeros((len(index), len(index)))
    kinds = [[index[t.encode()] for t in terms] for terms in IDENTITY_TERMS]
    for words in map(set, found):
        for terms in kinds:
            for a in words.intersection(terms):
                for b in set(terms) - words:
                    # Swapping a for b changes the logit by w[b] - w[a].
                    swaps[a, a] += 1
                    swaps[b, b] += 1
                    swaps[a, b] -= 1
                    swaps[b, a] -= 1
    n, pairs = len(texts), max(np.trace(swaps) / 2, 1)
    w, bias = np.zeros(len(index)), float(np.log(total[1] / total[0]))
    for _ in range(steps // 10):
        # Newton steps: the words chosen are few enough to solve for all at once.
        p = 1 / (1 + np.exp(-(np.bincount(row, w[column], n) + bias)))
        v = p * (1 - p) + 1e-6
        slope = np.bincount(column, (p - labels)[row], len(w)) + 2 * ridge * w + 2 * n * swap_penalty / pairs * swaps @ w
        dense = np.zeros((n, len(w)), np.float32)
        dense[row, column] = 1
        curve = (dense * v[:, None].astype(np.float32)).T @ dense + 2 * ridge * np.eye(len(w)) + 2 * n * swap_penalty / pairs * swaps
        cross = np.bincount(column, v[row], len(w))
        full = np.block([[curve, cross[:, None]], [cross[None], np.array([[v.sum()]])]])
        step = np.linalg.solve(full, np.r_[slope, (p - labels).sum()])
        step *= min(1.0, 2.0 / np.abs(step).max())
        w, bias = w - step[:-1], bias - step[-1]
        if np.abs(step).max() < 1e-4:
            break
    return {word: float(w[k]) for word, k in index.items() if w[k]}, float(bias)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> tuple[dict[bytes, float], float]:
    """Fit on at most ``most_rows`` labelled texts, chosen by a hash of ``doc_id``; ``labels`` has ``doc_id, toxic``.

    Only their words come to the driver.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id").select("toxic", "text")
    examples = rows.mapInArrow(_examples, "toxic int, words binary").toArrow()
    order = np.lexsort((examples["toxic"].to_numpy(), np.array(examples["words"].to_pylist(), object))) if examples.num_rows else []
    texts = [bytes(t).split() for t in examples["words"].to_pylist()]
    toxic = examples["toxic"].to_numpy().astype(np.int64)
    return fit([texts[k] for k in order], toxic[order] if len(texts) else np.zeros(0, np.int64))


def score(docs: DataFrame, model: tuple[dict[bytes, float], float], threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` (any columns besides ``text``) with ``toxicity`` from 0 to 1 and ``toxic``.

    Whole texts count; a null or empty one gets what the intercept alone gives.
    """
    weights, bias = model
    known = frozenset(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.array([bias + sum(weights[w] for w in sorted(known & words_of(v.as_buffer().to_pybytes() if v.is_valid else None)))
                               for v in batch["_bytes"]], float)
            p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            keep = [n for n in batch.schema.names if n != "_bytes"]
            yield pa.record_batch([*[batch[n] for n in keep], pa.array(p), pa.array(p >= threshold)], names=[*keep, "_toxicity", "_toxic"])

    carried = [F.col(f"`{c}`") for c in docs.columns]
    schema = docs.withColumns({"_toxicity": F.lit(0.0), "_toxic": F.lit(False)}).schema
    return docs.select(*carried, F.col("text").cast("binary").alias("_bytes")).mapInArrow(add, schema)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw the third of them marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("_toxicity").alias("score"), F.col("_toxic").cast("int").alias("predicted"))
