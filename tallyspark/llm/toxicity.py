"""Toxic passages: maximum-scoring segments of token log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import Cache, alphanumeric_words, crc_bucket, map_texts, text_bytes

#: Labelled documents of each class that a model is fitted on, at most.
FIT_DOCUMENTS = 8000
#: Bytes of a word that its stem keeps.
STEM = 5
#: What a token without evidence costs a segment.
DRIFT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and stems, and how documents' evidence turns into a probability."""

    words: dict[bytes, float]
    decay: float  # of the number of chance segments with their score
    chance: float  # log of the number of chance segments for each token at score 0
    slope: float
    intercept: float


#: Without evidence nothing is likely toxic: every document scores 0.12.
NO_EVIDENCE = ToxicityModel({}, 1.0, 0.0, 0.0, -2.0)


def segments(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a text, in one pass over its scored tokens.

    `scores` holds the (position, score) of tokens with evidence; every other one
    counts -DRIFT. A new segment joins earlier ones as long as that raises
    the total of the joined one.
    """
    # First, last, total before it, total after it, and the nearest earlier segment with a smaller total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in scores:
        total -= DRIFT * (position - at)
        at = position + 1
        if score <= 0:
            total += score
            continue
        first, last, before, after = position, position, total, total + score
        total, k = after, len(found) - 1
        while True:
            # What lies between a segment and the one that it remembers starts no lower, so it is passed over at once.
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            first, _, before, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((first, last, before, after, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def evidence(text: bytes, scores: dict, decay: float, chance: float) -> tuple[float, list[tuple[int, int, float]]]:
    """How far the segments of a text exceed what chance gives in a text of its length, and those that do."""
    words = alphanumeric_words(text)
    level = chance + math.log(max(len(words), 1))
    hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]
    significant = [(a, b, x) for a, b, s in segments(hits) if (x := decay * s - level) > 0]
    return sum(x for _, _, x in significant), significant


def lookup(words: dict[bytes, float]) -> Cache:
    """Scores of words; an unknown word has that of its stem."""
    return Cache(lambda w: words.get(w, words.get(w[:STEM] + b"*", 0.0)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """A model of `labels` (doc_id, toxic 0 or 1), from at most `fit_documents` documents of each class.

    A token's score is the log-odds of finding it in toxic and in other documents,
    each smoothed by a Dirichlet prior in proportion to all documents; words
    share evidence with their stem. Where the labels give no evidence, because a class is
    missing or no token tells toxic documents from others, the model is NO_EVIDENCE.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = (labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull())
                .select(F.col("doc_id").cast("long"), F.lit(value).alias("toxic")).distinct()
                .orderBy(order, "doc_id").limit(fit_documents))
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * fit_documents ids.
    texts = (docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("toxic", "text").distinct().persist())
    try:
        total = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        if len(total) < 2:
            return NO_EVIDENCE

        def tokens(rows):
            word, toxic = [], []
            for text, label in zip(rows["text"], rows["toxic"]):
                found = set(alphanumeric_words(text))
                found |= {w[:STEM] + b"*" for w in found}
                word += found
                toxic += [label] * len(found)
            return {"word": word, "toxic": toxic}

        counts = (map_texts(texts, tokens, "word binary, toxic int").groupBy("word")
                  .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")))
        # The prior holds a token in the share of documents that do, of either class, so it favours neither.
        prior = PRIOR * (F.col("toxic") + F.col("other")) / (total[0] + total[1])
        odds = F.log((F.col("toxic") + prior) / (total[1] + PRIOR)) - F.log((F.col("other") + prior) / (total[0] + PRIOR))
        # Among very many tokens some are only found in toxic documents by chance: the odds must stand far above their error.
        error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
        strong = (counts.where("toxic >= 5").withColumn("score", odds)
                  .where((F.col("score") > LEAST_ODDS) & (F.col("score") > LEAST_ERRORS * error)))
        words = {bytes(r["word"]): r["score"] for r in strong.select("word", "score").collect()}
        return calibrated(words, texts) if words else NO_EVIDENCE
    finally:
        texts.unpersist()


#: Documents that the Dirichlet prior counts for, and the log-odds from which a token counts as evidence,
#: as they are and in standard errors.
PRIOR, LEAST_ODDS, LEAST_ERRORS = 100.0, 2.5, 3.0


def calibrated(words: dict[bytes, float], texts: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law of chance segments on other documents, then the probability on all."""
    def best(rows):
        scores, out = lookup(words), {"toxic": rows["toxic"], "n": [], "best": []}
        for text in rows["text"]:
            found = alphanumeric_words(text)
            hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, found)) if s]
            out["n"].append(len(found))
            out["best"].append(max((s for _, _, s in segments(hits)), default=0.0))
        return out

    seen = map_texts(texts, best, "toxic int, n long, best double").toPandas()
    other = seen[seen["toxic"] == 0]
    # Largest chance scores follow a Gumbel law whose location grows with log(length) / decay.
    spread = max(float(other["best"].std(ddof=0)), 0.5)
    decay = math.pi / (spread * math.sqrt(6))
    chance = float((decay * other["best"] - np.log(other["n"].clip(lower=1))).mean()) - 0.5772

    def total(rows):
        scores = lookup(words)
        return {"toxic": rows["toxic"], "x": [evidence(t, scores, decay, chance)[0] for t in rows["text"]]}

    seen = map_texts(texts, total, "toxic int, x double").toPandas()
    x, y = np.log1p(seen["x"].to_numpy()), seen["toxic"].to_numpy()
    if not x[y == 1].any():
        return NO_EVIDENCE
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    slope, intercept = 1.0, -1.0
    for _ in range(50):  # Newton steps, held back by a small penalty where the classes separate
        p = 1 / (1 + np.exp(-(slope * x + intercept)))
        g = np.array([(weight * (y - p) * x).sum() - 0.01 * slope, (weight * (y - p)).sum() - 0.01 * intercept])
        v = weight * p * (1 - p)
        h = np.array([[(v * x * x).sum() + 0.01, (v * x).sum()], [(v * x).sum(), v.sum() + 0.01]])
        step = np.linalg.solve(h, g)
        slope, intercept = slope + np.clip(step[0], -2, 2), intercept + np.clip(step[1], -2, 2)
    # A falling slope would call documents toxic for having no evidence.
    return ToxicityModel(words, decay, chance, float(slope), float(intercept)) if slope > 0 else NO_EVIDENCE


def rated(text: bytes, model: ToxicityModel, scores: dict) -> tuple[float, list[tuple[int, int, float]]]:
    """How likely a text is toxic, and its significant passages."""
    x, found = evidence(text, scores, model.decay, model.chance)
    return 1 / (1 + math.exp(-(model.slope * math.log1p(x) + model.intercept))), found


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that score less than `least`, unchanged; each is judged by its own text, whatever its id."""
    scores = lookup(model.words)

    def keep(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            yield batch.filter(pa.array([rated(t.as_py() or b"", model, scores)[0] < least for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1: how likely the document is toxic), and its significant passages.

    passages holds first and last word (runs of letters and digits, from 0) and how
    far each exceeds chance. A null or empty text has none and the lowest
    score. One row for each row of `docs`.
    """
    scores = lookup(model.words)

    def rate(rows):
        out = {"doc_id": rows["doc_id"], "score": [], "passages": []}
        for text in rows["text"]:
            score, found = rated(text, model, scores)
            out["score"].append(score)
            out["passages"].append([{"first": a, "last": b, "excess": s} for a, b, s in found])
        return out

    return map_texts(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), rate,
                     "doc_id long, score double, passages array<struct<first: long, last: long, excess: double>>")


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of one fold of `folds`."""
    model = fit_toxicity(docs, labels.where(crc_bucket("doc_id", folds) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (crc_bucket("doc_id", folds) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
