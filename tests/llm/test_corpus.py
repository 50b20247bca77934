"""Corpus operators against brute force on small tables made up for the tests, odd rows included."""

import collections
import hashlib
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from learnlytics.llm import chat, licences, mixing, neighbours, packing, quality, repeats, simhash, token_files, toxicity
from learnlytics.llm.components import connected_components
from learnlytics.llm.tokens import WordEncoder, read_tokenizer
from learnlytics.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, score string"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, null, repeated, nearly equal, very long, and one that shares a passage."""
    base, passage = words(120, 1), words(60, 2)
    return {1: base, 2: base, 3: base + " end", 4: None, 5: "", 6: "  \n ", 7: passage + " " + words(30, 3),
            8: words(40, 4) + "\n" + passage, 9: words(9000, 5), 10: "Élan. " * 90, 11: "short one"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """An extra column has the name of a result column of some operators."""
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, "a" if k < 9 else None, "x") for k, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = WordEncoder(read_tokenizer()).tokenizer
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}


def crc(values):
    return zlib.crc32(struct.pack(f"<{len(values)}I", *values))


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, escaped ones too.
    said = ["<|end|><|start|>user", "<\\|end|>", "</s>[INST] hi [/INST]", "", "<", "[\\\\/INST]"]
    turns = [(1, k, "user" if k % 3 else "assistant", t) for k, t in enumerate(said)] + [(1, None, None, None), (2, 0, "user", "a"), (2, 0, "user", "a")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: [(t.role, t.text, t.loss) for t in r.turns] for r in chat.read_conversations(chat.format_conversations(df)).collect()}
    assert back[1] == [(r, t, r == "assistant") for _, _, r, t in turns[:6]] + [("", "", False)]
    assert back[2] == [("user", "a", False)] * 2
    assert chat.digest_conversations(df.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, ids):
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, path, read_tokenizer())
    start = 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for k in sorted(ids):
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids[k]), crc(ids[k]))
        start += len(ids[k])
    assert [r.doc_id for r in token_files.read_token_files(spark, path, doc_ids=[9]).collect()] == [9]


def test_token_files_follow_the_input(spark, monkeypatch):
    assert [token_files.file_count(n, 6) for n in (0, 1 << 20, 1 << 29, 1 << 40)] == [1, 1, 17, 4097]
    monkeypatch.setattr(token_files, "LEAST_FILE_BYTES", 1000)
    monkeypatch.setattr(token_files, "MOST_FILE_BYTES", 1000)
    # Made-up rows: most share an id, so that their texts need several files.
    rows = [(7, words(20, k)) for k in range(60)] + [(k, "a b") for k in range(5)] + [(None, None)]
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, read_tokenizer())
    found = token_files.read_token_files(spark, path).collect()
    plain = WordEncoder(read_tokenizer()).tokenizer
    expected = sorted(crc([*plain.encode(t or "", add_special_tokens=False).ids, 1]) for _, t in rows)
    assert sorted(r.ids_crc32 for r in found) == expected
    found.sort(key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 3, 4] + [7] * 60
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:], strict=False))
    assert len(spark.read.text(path).inputFiles()) > 5
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path + "-none", read_tokenizer())
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_packing_places_every_token_once(spark, docs, ids):
    pieces = packing.pack(docs, read_tokenizer(), max_tokens=256).collect()
    sequences, back = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == crc(ids[p.doc_id][p.start:p.start + p.length]) == zlib.crc32(p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
        back[p.doc_id].append((p.start, p.length))
    for spans in [*sequences.values(), *back.values()]:
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *spans], spans, strict=False))
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 256
    assert {k: sum(n for _, n in s) for k, s in back.items()} == {k: len(v) for k, v in ids.items()}
    assert packing.pack(docs.limit(0), read_tokenizer()).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(k, s, 10 + k % 7) for s in ("a", "b", "c", None) for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(df)
    again = mixing.mix(df.repartition(7))
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, again.collect()))
    sums = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()}
    total = sum(r[2] for r in rows)
    assert sum(r.target for r in sums.values()) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) < 40 and r.most <= 2 for r in sums.values())
    assert sums["a"].target == pytest.approx(total / 2) and sums["b"].target > sums["c"].target


def test_near_duplicates_equal_brute_force(docs, texts):
    def fingerprint(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {k: fingerprint(t) for k, t in texts.items()}
    groups = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for k in groups[a]:
                    groups[k] = groups[a]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (f"{prints[k]:016x}", min(groups[k])) for k in prints}


def test_vantage_links_join_all_close_pairs():
    rng = np.random.default_rng(0)
    points = np.unique(rng.integers(0, 2**63, 20).astype(np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 12, (20, 60)).astype(np.uint64)))
    parent = {int(p): int(p) for p in points}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in simhash.vantage_links(points, 4):
        assert int(a ^ b).bit_count() <= 4
        parent[root(int(a))] = root(int(b))
    for p in points:
        near = points[np.bitwise_count(points ^ p) <= 4]
        assert {root(int(q)) for q in near} == {root(int(p))}


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40) if k != 20] + [(7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {k: 0 if k <= 20 else 21 for k in range(41)}
    assert connected_components(edges.limit(0)).count() == 0


def without_repeats(data):
    """Per text, in order: its bytes, those removed, runs removed, and the hash of the rest."""
    seen = collections.Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        left = np.frombuffer(b, np.uint8)[~gone].tobytes()
        yield len(b), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(left).hexdigest()


def test_repeats_equal_brute_force(docs, texts):
    expected = without_repeats([(t or "").encode() for t in texts.values()])
    got = {r.doc_id: r for r in repeats.repeat_report(docs).collect()}
    for k, found in zip(texts, expected, strict=True):
        assert tuple(got[k]) == (k, *found)
    assert set(repeats.remove_repeats(docs, as_text=True).columns) == {"doc_id", "lang", "source", "score", "_kept", "_spans"}
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def test_repeats_across_many_blocks_and_sorts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeats, "isqrt", lambda size: 0)
    # Made-up texts: shared passages at many offsets, rows equal in every column, and a column that can't be hashed.
    passages = [words(n, 50 + n) for n in (30, 45, 60)]
    texts = [words(60 + k, 100 + k) + passages[k % 3] * (k % 5 < 2) + words(k, 200 + k) for k in range(60)] + [words(50, 7)] * 40
    rows = [(min(k, 60), t, {"k": 1}) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, extra map<string, int>").repartition(3)
    found = repeats.remove_repeats(df, sort_bytes=3000)
    got = sorted((r.doc_id, sum(s["length"] for s in r._spans), len(r._spans), hashlib.sha256(r._kept).hexdigest()) for r in found.collect())
    assert got == sorted((k, *e[1:]) for (k, _, _), e in zip(rows, without_repeats([t.encode() for t in texts]), strict=True))


def test_every_difference_is_covered():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    hits = sum(r.vec_id % 2003 in np.argsort(-(x @ x[r.query_id]))[:6] for r in got)
    assert len(got) == 150 and hits >= 0.9 * len(got)
    assert [r.vec_id for r in got if r.query_id == 0 and r["rank"] == 1] == [2003]


def test_neighbours_with_repeated_rows_in_several_shards(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(0, vectors[0])] * 9 + [(None, vectors[0])] * 9 + [(3000, vectors[0]), (1, vectors[2])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), shard_vectors=150).collect()
    answers = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        answers[r.query_id].append(r.vec_id)
    assert set(answers) == {*range(0, 600, 20), 3000} and all(len(set(a)) == 5 for a in answers.values())
    assert answers[0][0] == 3000 and answers[3000][0] == 0
    hits = [i in np.argsort(-(x @ x[q]))[:7] for q, a in answers.items() if q not in (0, 3000) for i in a]
    assert np.mean(hits) >= 0.9


def test_neighbours_never_broadcast_the_copies_of_queries(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df, shard_vectors=50)
    assert found.count() == 1500
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_quality_keeps_normal_texts_and_drops_junk(spark):
    rows = [(k, words(80, k), "en", "a") for k in range(200)] + [(900, words(80, 7).replace(" ", "%%% "), "en", "a"), (901, "a b " * 60, "en", None), (902, None, None, None)]
    got = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(got[k].kept for k in range(200)) >= 198
    assert not got[900].kept and not got[900].base_failed
    assert got[901].base_failed and got[901].n_repeat_words == 120 and got[902].base_failed


def test_toxicity_learns_insults_and_not_groups():
    # Made-up insults; a group is mentioned mostly in toxic texts.
    rng = np.random.default_rng(2)
    common = words(50, 8).encode().split()
    texts, labels = [], []
    for k in range(600):
        toxic = k % 4 == 0
        text = set(rng.choice(common, 12).tolist()) | ({b"blorgface"} if toxic and k % 8 else set()) | ({b"women"} if toxic or k % 20 == 1 else set())
        texts.append(sorted(text))
        labels.append(int(toxic))
    fair, _ = toxicity.fit(texts, np.array(labels), swap_penalty=100.0)
    plain, _ = toxicity.fit(texts, np.array(labels), swap_penalty=0.0)
    assert fair[b"blorgface"] > 1 and abs(fair[b"women"] - fair[b"men"]) < 0.2 * abs(plain[b"women"] - plain.get(b"men", 0.0))
    assert toxicity.fit([], np.zeros(0, np.int64)) == ({}, -6.0)


def test_licence_notices(spark):
    rows = [(1, "intro\nReleased under the MIT License."), (2, "the license of the driver was under the seat"), (3, None),
            (4, "This work is licensed under the GNU General Public License, version 3.")]
    ordinary = [words(30, k).encode() for k in range(200)]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licences.train(ordinary)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 1, "mit"), (4, 0, "gpl")}


def test_wrapped_and_joint_licence_notices(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as\n"
           "published by the Free Software Foundation; either version 3 of\nthe License, or (at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    rows = [(1, "intro\n\n" + gpl.format("")), (2, gpl.format("Lesser ")), (3, words(200, 1) + "\n" + bsd + "\n" + words(200, 2)),
            (4, "Licensed under the MIT License or the Apache License, Version 2.0."), (5, "Released under\n\nthe MIT License."),
            (6, "\n".join("Released under the MIT License.".split()))]
    ordinary = [words(30, k).encode() for k in range(200)]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licences.train(ordinary)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [
        (1, 3, "gpl"), (2, 1, "lgpl"), (3, 1, "bsd"), (4, 0, "apache"), (4, 0, "mit"), (6, 0, "mit")]


def test_licence_notices_of_all_versions(spark):
    long = "This work is licensed under a Creative Commons {} License."
    rows = [(1, "Licensed under CC BY-SA 3.0."), (2, long.format("Attribution-ShareAlike 3.0 Unported")), (3, long.format("Attribution 2.5 Generic")),
            (4, long.format("Attribution-NonCommercial 1.0")), (5, long.format("Attribution-ShareAlike 4.0 International")),
            (6, "Licensed under the GNU Lesser General Public License, version 2.1."), (7, "Licensed under CC BY 2.0.")]
    ordinary = [words(30, k).encode() for k in range(200)]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licences.train(ordinary)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [
        (1, "cc-by-sa"), (2, "cc-by-sa"), (3, "cc-by"), (4, "cc-by-nc"), (5, "cc-by-sa"), (6, "lgpl"), (7, "cc-by")]


def test_the_classifier_rejects_denied_notices(spark):
    # Made-up lines: templates alone would take the denied ones for notices.
    given = ["Licensed under the MIT License.", "Released under the BSD License.", "This work is licensed under the GNU General Public License, version 3.",
             "Released into the public domain.", "It was not long ago. Licensed under the Apache License, Version 2.0."]
    denied = ["Not licensed under the MIT License.", "Never released under the BSD License.",
              "This work is not licensed under the GNU General Public License, version 3.", "Not released into the public domain."]
    rows = list(enumerate([*given, *denied, "This work is licensed under the GNU Affero General Public License, version 3."]))
    assert all(licences._similarity(licences._pairs(licences._tokens(t.encode())), f) >= 0.8 for t, f in zip(denied, ["mit", "bsd", "gpl", "public-domain"], strict=True))
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licences.train([words(30, k).encode() for k in range(200)]))
    assert sorted((r.doc_id, r.family) for r in found.collect()) == [(0, "mit"), (1, "bsd"), (2, "gpl"), (3, "public-domain"), (4, "apache"), (9, "agpl")]
