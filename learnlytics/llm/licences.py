"""Finding licence notices: a trained paragraph classifier, confirmed against known notices.

Softmax regression over the words and word pairs of a passage rates the licence
families and "unknown".  It is trained on the notices below, whole and damaged, and on
ordinary paragraphs and denied notices, and its confidence is calibrated on examples it
didn't learn from.  Every family likelier than "unknown" counts if the passage also
holds most word pairs of one of the family's notices.  Passages are single lines and,
as notices are often wrapped, overlapping stretches of each run of lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices by which texts declare their licence.
NOTICES = {
    "agpl": ("This work is licensed under the GNU Affero General Public License, version 3.",
             "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "bsd": ("Released under the BSD License.", "Licensed under the 3-clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "Licensed under the GNU General Public License, version 2.",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.",
             "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "mpl": ("Licensed under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License"),
    "public-domain": ("Released into the public domain.", "Dedicated to the public domain under CC0 1.0."),
}
FAMILIES = ("unknown", *NOTICES)
#: Words by which a notice gives its licence, and words that take it back: "not licensed under".
GIVING, DENYING = frozenset((b"licensed", b"released", b"dedicated", b"granted")), (b"not", b"never")
#: Words of a stretch, about as many as a training example has, and from one stretch to the next.
#: What is left to overlap exceeds the longest notice.
STRETCH, STEP = 48, 24
#: Words in which, besides numbers, the versions of one licence differ.
VERSION_WORDS = frozenset((b"international", b"unported", b"generic"))
TOKEN = re.compile(rb"[a-z0-9]+(?:-[a-z]+)*|[\x80-\xff]+")

Model = tuple[dict[object, int], np.ndarray, float]


def _tokens(paragraph: bytes) -> list[bytes]:
    """Words in lower case, without those that only tell a licence's version."""
    return [w for w in TOKEN.findall(paragraph.lower()) if not w.isdigit() and w not in VERSION_WORDS]


def _features(tokens: list[bytes]) -> set:
    return {*tokens, *zip(tokens, tokens[1:], strict=False)}


def _denied(words: list[bytes], by: bytes) -> list[bytes]:
    """A notice with ``by`` before the word that gives the licence, if it has one."""
    at = next((k for k, w in enumerate(words) if w in GIVING), None)
    return words if at is None else [*words[:at], by, *words[at:]]


def _examples(ordinary: list[list[bytes]], rng: np.random.Generator) -> tuple[list[set], np.ndarray]:
    """Notices with words lost and ordinary words around them; as unknown, ordinary paragraphs and notices out of order or denied."""
    texts, labels = [], []
    filler = [w for p in ordinary for w in p][:20_000] or [b"text"]
    for k, family in enumerate(NOTICES, 1):
        for notice in NOTICES[family]:
            words = _tokens(notice.encode())
            for n in range(60):
                kept = [w for w in words if n < 10 or rng.random() > 0.1]
                around = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, 30))]
                cut = rng.integers(0, len(around) + 1)
                texts.append(_features([*around[:cut], *kept, *around[cut:]]))
                labels.append(k)
                denied = _denied(kept, DENYING[n % len(DENYING)])
                if denied != kept:
                    texts.append(_features([*around[:cut], *denied, *around[cut:]]))
                    labels.append(0)
            for _ in range(20):
                texts.append(_features([words[i] for i in rng.permutation(len(words))]))
                labels.append(0)
    texts += [_features(p) for p in ordinary]
    return texts, np.array(labels + [0] * len(ordinary))


def train(ordinary: list[bytes], steps: int = 300, ridge: float = 1e-4) -> Model:
    """Features, weights (the last row is the intercept) and the factor that calibrates confidence."""
    known = set().union(*(_features(_tokens(n.encode())) for notices in NOTICES.values() for n in notices))
    # Denials count as pairs only: the words alone are common around notices, too.
    known |= {(by, word) for by in DENYING for word in GIVING}
    index = {f: k for k, f in enumerate(sorted(known, key=repr))}
    plain = [t for t in map(_tokens, sorted(ordinary)) if max(_similarity(_pairs(t), f) for f in NOTICES) < 0.5]
    texts, labels = _examples(plain, np.random.default_rng(0))
    x = np.zeros((len(texts), len(index) + 1), np.float32)
    x[:, -1] = 1
    for row, features in zip(x, texts, strict=True):
        row[[index[f] for f in features if f in index]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[labels]
    held = np.arange(len(x)) % 4 == 0
    w, speed = np.zeros((x.shape[1], len(FAMILIES)), np.float32), 0.0
    for _ in range(steps):
        slope = x[~held].T @ (_softmax(x[~held] @ w) - y[~held]) / (~held).sum() + ridge * w
        speed = 0.9 * speed - 0.5 * slope
        w = w + speed
    losses = {t: -np.log(_softmax(t * (x[held] @ w))[np.arange(held.sum()), labels[held]] + 1e-9).mean() for t in np.geomspace(0.2, 5, 25)}
    return index, w, float(min(losses, key=losses.get))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _pairs(tokens: list[bytes]) -> set:
    return set(zip(tokens, tokens[1:], strict=False))


NOTICE_PAIRS = {family: [_pairs(_tokens(n.encode())) for n in notices] for family, notices in NOTICES.items()}


SHORTEST = min(len(pairs) for notices in NOTICE_PAIRS.values() for pairs in notices)
KNOWN_PAIRS = frozenset().union(*(pairs for notices in NOTICE_PAIRS.values() for pairs in notices))
#: Pairs that tell a family from all others, whose notices can be alike in most words.
OWN_PAIRS = {family: frozenset().union(*notices).difference(*(pairs for f in NOTICES if f != family for pairs in NOTICE_PAIRS[f]))
             for family, notices in NOTICE_PAIRS.items()}


def _similarity(pairs: set, family: str) -> float:
    """The largest share of a notice's word pairs, among the family's notices, that ``pairs`` has."""
    return max(len(pairs & notice) / len(notice) for notice in NOTICE_PAIRS[family])


def _confirmed(tokens: list[bytes], model: Model, least_similarity: float) -> list[tuple[str, float, float]]:
    """``family, probability, similarity`` of each family with a notice in the tokens."""
    pairs = KNOWN_PAIRS.intersection(zip(tokens, tokens[1:], strict=False))
    if len(pairs) < least_similarity * SHORTEST:
        return []
    alike = {f: s for f in NOTICES if (s := _similarity(pairs, f)) >= least_similarity}
    if not alike:
        return []
    index, weights, calibration = model
    known = [i for f in _features(tokens) if (i := index.get(f)) is not None]
    logits = calibration * (weights[known].sum(0) + weights[-1])
    # Each family is weighed against "unknown" alone: a second licence doesn't make the first less likely.
    chances = dict(zip(FAMILIES, (1 / (1 + np.exp(logits[0] - logits))).tolist(), strict=True))
    likely = [f for f in alike if chances[f] > 0.5]
    told_apart = [f for f in likely if pairs & OWN_PAIRS[f]]
    return [(f, chances[f], alike[f]) for f in told_apart or sorted(likely, key=chances.get)[-1:]]


def _lines_of(words: list[bytes], lines: list[int], family: str) -> range:
    """The fewest lines of a stretch that hold as much of the family's notice as all of it."""
    full, first, end = _similarity(_pairs(words), family), 0, len(words)
    for cut in [n for n in range(1, end) if lines[n] != lines[n - 1]]:
        if _similarity(_pairs(words[cut:]), family) < full:
            break
        first = cut
    for cut in [n for n in range(end - 1, first, -1) if lines[n] != lines[n - 1]]:
        if _similarity(_pairs(words[first:cut]), family) < full:
            break
        end = cut
    return range(lines[first], lines[end - 1] + 1)


def _search(text: bytes, model: Model, least_similarity: float) -> Iterator[tuple[int, str, float, float]]:
    """``line, family, probability, similarity`` of each notice, a wrapped one under its first line."""
    words, lines, seen = [], [], set()
    for k, line in enumerate([*text.split(b"\n"), b""]):
        tokens = _tokens(line)
        for family, *figures in _confirmed(tokens, model, least_similarity):
            seen.add((family, k))
            yield k, family, *figures
        words += tokens
        lines += [k] * len(tokens)
        # A blank line ends the run; before it, a stretch waits until it is full.
        blank = not line.strip()
        starts = range(0, max(len(words) - STEP, min(len(words), 1)) if blank else len(words) - STRETCH + 1, STEP)
        for start in starts:
            part, places = words[start:start + STRETCH], lines[start:start + STRETCH]
            for family, *figures in _confirmed(part, model, least_similarity):
                held = {(family, n) for n in _lines_of(part, places, family)}
                if not held & seen:
                    yield min(held)[1], family, *figures
                seen |= held
        done = len(words) if blank else len(starts) * STEP
        del words[:done], lines[:done]


def find_notices(docs: DataFrame, model: Model, least_similarity: float = 0.8) -> DataFrame:
    """``doc_id, paragraph`` (its first line, from 0), ``family, probability, similarity`` of each licence notice in ``doc_id, text``.

    Whole texts are read; null and empty ones have no notice.  A line that names several licences gives a row for each.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True) if value.is_valid
                    for found in _search(value.as_buffer().to_pybytes(), model, least_similarity)]
            kinds = (batch["doc_id"].type, pa.int64(), pa.string(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)],
                                  names=["doc_id", "paragraph", "family", "probability", "similarity"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        find, f"doc_id {kind}, paragraph long, family string, probability double, similarity double")


def license_notices(docs: DataFrame, most_texts: int = 300) -> DataFrame:
    """Train with the paragraphs of at most ``most_texts`` texts under 20,000 bytes as ordinary ones, then search all of ``docs``."""
    # The smallest hashes are found among ids alone; only the chosen texts are sent.
    chosen = docs.where("octet_length(text) < 20000").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    sample = docs.where("octet_length(text) < 20000").join(chosen.distinct(), "doc_id", "left_semi").select(
        F.col("text").cast("binary").alias("text")).limit(2 * most_texts)
    ordinary = [line for row in sample.collect() for line in bytes(row["text"]).split(b"\n") if line]
    return find_notices(docs, train(ordinary[:3000]))
