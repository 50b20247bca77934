"""Conversations, text counts, source mixes and toxicity against plain versions or held-out labels."""

import collections
import hashlib
import os
import re

import numpy as np
from pyspark.sql import functions as F

from learnlytics.llm import chat, mixing, quality, toxicity
from learnlytics.llm.store import table


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up turns: control strings whole, cut and escaped, code points beyond 16 bits, nulls, roles in a row.
    said = ["<|end|>", "<|start|>user<|text|>", "<\\|end|>", "</s>[INST] ok [/INST]", "", None, "\n", "é😀", "<", "|end|>", "a\\"]
    rng = np.random.default_rng(4)
    turns = [(c, k, ("user", "assistant", "system")[rng.integers(3)], said[rng.integers(len(said))]) for c in range(40) for k in range(1 + c % 9)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    talks = collections.defaultdict(list)
    for conv, _, role, text in turns:
        talks[conv].append((role, text or ""))
    got = {r.conv_id: r for r in chat.digest_conversations(df).collect()}
    assert set(got) == set(talks)
    for conv, talk in talks.items():
        loss = "".join(text for role, text in talk if role == "assistant")
        everything = "".join(f"{role}\n{text}\n" for role, text in talk)
        assert tuple(got[conv])[1:5] == (
            len(talk), hashlib.sha256(everything.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    parts = ["a", "b", "é", "😀#", "<|>", " ", "\x1c", "long" * 9]
    gaps = [" ", " ", "\n", "\t", "\r\n", "\x0b", "  \n\n"]
    texts = [None, "", " \n ", "a b " * 60] + [
        "".join(parts[rng.integers(1 + k % len(parts))] + gaps[rng.integers(len(gaps))] for _ in range(rng.integers(1, 90))) for k in range(150)]
    df = spark.createDataFrame([(k, t, None, "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality.quality_verdicts(df).collect()}
    for k, text in enumerate(texts):
        counts = plain_counts(text)
        assert tuple(got[k][c] for c in quality.COUNTS) == counts
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert got[k].base_failed == failed and not (failed and got[k].kept)


def plain_targets(sizes, share=1.5, most=2.0):
    """Hand out the total by weight; sources that are full stop, and the rest goes round again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        level = left / max(sum(w for s, w in weights.items() if s not in full), 1)
        over = {s for s in names if s not in full and level * weights[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else level * weights[s] for s in names}
        full |= over


def test_mix_equals_plain_targets_and_spreads_copies(spark):
    rng = np.random.default_rng(6)
    count = {"a": 30, "b": 900, "é": 200, "Z": 5, None: 60, "": 300, "none": 4}
    rows = [(k, s, int(rng.integers(1, 60)) if s != "none" else 0) for s, n in count.items() for k in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(6)
    sizes = collections.Counter()
    for _, s, size in rows:
        sizes[s] += size
    targets, got = plain_targets(sizes), collections.defaultdict(list)
    for r in mixing.mix(df).collect():
        got[r.source].append(r)
    assert {s: len(v) for s, v in got.items()} == count
    for s, docs in got.items():
        assert all(r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 for r in docs)
        # Along the documents in order of size, the copies never stray from their expected number.
        rate = targets[s] / sizes[s] if sizes[s] else 0
        copies = np.cumsum([r.copies for r in sorted(docs, key=lambda r: (r["size"], r.doc_id))])
        assert np.abs(copies - rate * np.arange(1, len(docs) + 1)).max() <= 1 + 1e-9
        assert abs(sum(r.copies * r["size"] for r in docs) - targets[s]) <= 2 * 60


def test_toxicity_of_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = table(spark, data, "labels")
    scored = toxicity.score_held_out(table(spark, data, "documents"), labels).where("held_out").join(labels, "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in scored.where("toxic is not null").groupBy("toxic", "predicted").count().collect()}
    found, missed, wrong = n.get((1, 1), 0), n.get((1, 0), 0), n.get((0, 1), 0)
    assert found >= 0.75 * (found + missed) > 50 and wrong <= 0.02 * found
    ranked = scored.where("toxic is not null").groupBy("toxic").agg(F.avg("score").alias("mean")).collect()
    assert {r.toxic: r.mean > 0.5 for r in ranked} == {0: False, 1: True}
