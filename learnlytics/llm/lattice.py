"""Text probabilities from all ways to spell a text with the pieces of an existing vocabulary.

Every segmentation of a word into pieces is a path through a lattice, weighted by the pieces'
scores; a forward recursion in log space adds up all paths.  A word of the training texts is a
piece of its own, too, weighted by its count: the more texts, the more such pieces.  No piece
crosses white space, so the probability of a text is the product of those of its words
and of its end.  Each distinct word is therefore spelled once, whatever the number of texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.store import save

#: How vocabularies write the start of a word.
START = "▁"
#: Words that a task counts before it passes the counts on.
COUNTED = 200_000
#: Most common words that every task holds; the others are looked up in one join.
COMMON = 200_000
#: Added to each count by the plain word model.
ADDED = 0.1


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Natural logarithm of the weight of each piece of a sentencepiece vocabulary.

    Without a path: ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    Scores of a unigram vocabulary are such logarithms.  Those of a BPE vocabulary are
    whole numbers that tell its order by frequency; by Zipf's law, the n-th piece has a share of 1 / n.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usual = [k for k in range(len(model)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    scores = {model.id_to_piece(k): model.get_score(k) for k in usual}
    if all(score == int(score) for score in scores.values()):
        order = sorted(scores, key=scores.get, reverse=True)
        scores = {piece: -log(n) for n, piece in enumerate(order, 1)}
    total = log(sum(map(exp, scores.values())))
    return {piece: score - total for piece, score in scores.items()}


class Lattice:
    """Marginal probabilities of words under a table of pieces."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        #: Weight of one byte of a character that is no piece: that of the rarest piece.
        self.byte = min(pieces.values())
        #: The end of a text weighs as much as the most common piece.
        self.end = max(pieces.values())

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed weights of all segmentations of a word."""
        text, weight, longest = START + word, self.pieces.get, self.longest
        reached = [0.0]
        for end in range(1, len(text) + 1):
            paths = [reached[start] + w for start in range(max(0, end - longest), end) if (w := weight(text[start:end])) is not None]
            if text[end - 1] not in self.pieces:
                paths.append(reached[-1] + self.byte * len(text[end - 1].encode()))
            best = max(paths)
            reached.append(best + log(sum([exp(p - best) for p in paths])) if len(paths) > 1 else best)
        return reached[-1]


@lru_cache(maxsize=1)
def _lattice(pieces: tuple[tuple[str, float], ...]) -> Lattice:
    return Lattice(dict(pieces))


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in texts.cast(pa.binary()).to_pylist():
        yield (text or b"").lower().split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in training texts; words of other texts count 0."""
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for words, held_out in zip(_words(batch["text"]), batch["held_out"].to_pylist(), strict=True):
            counts.update(dict.fromkeys(words, 0) if held_out else words)
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def _spell(pieces: tuple[tuple[str, float], ...]):
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(pieces)
        for batch in batches:
            spelled = [lattice.log_probability(word.decode()) for word in batch["word"].to_pylist()]
            yield pa.record_batch([batch["word"], batch["n"], pa.array(spelled, pa.float64())], names=["word", "n", "spelled"])

    return spell


def _add_common(common: list[bytes], figures: np.ndarray):
    """Sums over the common words of each text, and its other words with their counts."""
    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {word: k for k, word in enumerate(common)}
        for batch in batches:
            sums, tokens, others = [], [], []
            for words in _words(batch["text"]):
                places = [place.get(word, -1) for word in words]
                found = np.array(places, np.int64)
                sums.append(figures[found[found >= 0]].sum(0))
                tokens.append(len(words))
                others.append(Counter([word for word, k in zip(words, places, strict=True) if k < 0]))
            rare = pa.StructArray.from_arrays([pa.array(list(chain.from_iterable(others)), pa.binary()), pa.array(
                list(chain.from_iterable(o.values() for o in others)), pa.int64())], ["word", "n"])
            offsets = np.cumsum([0, *map(len, others)]).astype(np.int32)
            yield pa.record_batch([
                batch["row"], batch["doc_id"], batch["held_out"], pa.array(tokens, pa.int64()),
                *np.array(sums).reshape(-1, figures.shape[1]).T.copy(), pa.ListArray.from_arrays(offsets, rare)],
                names=["row", "doc_id", "held_out", "tokens", *FIGURES, "rare"])

    return add_common


#: Per word: whether training texts hold it, and its log10 probability by counts alone, by all paths, and by pieces alone.
FIGURES = ["known", "base", "path", "spelled"]


def score_texts(docs: DataFrame, held_out: Column, pieces: dict[str, float] | None = None) -> DataFrame:
    """Log10 probability of each ``text``, learning from those not ``held_out`` (null: learnt from).

    Words are parted by ASCII white space, A to Z in small letters; each text ends in one
    further token, so an empty or null one has that alone.  Returns ``doc_id, held_out, n_tokens,
    n_known`` (tokens that training texts hold), ``train_tokens, base_score`` (smoothed word counts),
    ``score`` (the lattice) and ``spelled_score`` (the lattice without words as pieces).
    Each row gets a result, repeated ones too.
    """
    lattice = Lattice(pieces or read_pieces())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    ends = texts.where("not held_out").count()
    counts = texts.select("held_out", "text").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = save(counts.mapInArrow(_spell(tuple(lattice.pieces.items())), "word binary, n long, spelled double"), "spelled-words")

    by_size = words.where("n > 0").groupBy(F.floor(4 * F.log2("n")).alias("size")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"), F.count_if(F.col("n") == 1).alias("single")).orderBy(F.desc("size")).collect()
    total = sum(r.tokens for r in by_size) + ends
    distinct = sum(r.words for r in by_size) + (ends > 0)
    # As many unseen words are to be expected as were seen once.
    unseen = float(max(1, sum(r.single for r in by_size)))
    held, least = 0, None
    for r in by_size:
        held += r.words
        if held > COMMON:
            break
        least = r["size"]

    def figures(n: Column, spelled: Column) -> list[Column]:
        path = F.when(n > 0, F.log10(n + unseen * F.exp(spelled))).otherwise(F.log10(F.lit(unseen)) + spelled / log(10))
        return [(n > 0).cast("double").alias("known"), (F.log10(n + ADDED) - F.log10(F.lit(total + ADDED * (distinct + 1)))).alias("base"),
                (path - F.log10(F.lit(total + unseen))).alias("path"), (spelled / log(10)).alias("spelled")]

    known = words.select("word", "n", *figures(F.col("n"), F.col("spelled")))
    is_common = F.lit(False) if least is None else (F.col("n") > 0) & (F.floor(4 * F.log2("n")) >= least)
    common = known.where(is_common).drop("n").toArrow()
    table = np.stack([common[c].to_numpy() for c in FIGURES], 1)
    parts = save(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _add_common(common["word"].to_pylist(), table),
        "row long, doc_id long, held_out boolean, tokens long, known double, base double, path double, spelled double, rare array<struct<word binary, n long>>"),
        "scored-texts")
    rare = parts.select("row", F.inline("rare").alias("word", "times")).join(known.where(~is_common), "word").groupBy("row").agg(
        *[F.sum(F.col(c) * F.col("times")).alias(f"rare_{c}") for c in FIGURES])
    end = parts.sparkSession.range(1).select(*figures(F.lit(ends), F.lit(lattice.end))).first()

    def whole(figure: str) -> Column:
        return F.col(figure) + F.coalesce(F.col(f"rare_{figure}"), F.lit(0.0)) + F.lit(end[figure])

    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("tokens") + 1).alias("n_tokens"), F.round(whole("known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), whole("base").alias("base_score"), whole("path").alias("score"),
        whole("spelled").alias("spelled_score"))
