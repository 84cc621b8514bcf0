"""Hard negatives of anchor vectors: rows of other labels that score just below a positive."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpointed

#: Rows and anchors on either side of one matrix product.
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, units, size) of all rows with a label and a finite vector; units are floor(scale * x)."""
    x = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()
             & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
    row = F.min(F.struct("label", F.transform(x, lambda v: F.floor(v * scale)).alias("units"))).alias("row")
    return (vectors.where(sound).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row)
            .select("vec_id", "row.*", F.size("row.units").alias("size")))


def scores(rows: pd.DataFrame, anchors: pd.DataFrame) -> np.ndarray:
    """Exact inner products, a line for each anchor; floating point is used only where it is exact."""
    a, b = np.stack(anchors["units"]), np.stack(rows["units"])
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if top < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def compare(rows: DataFrame, anchors: DataFrame, keys: list[str], choose: Callable, schema: str) -> DataFrame:
    """`choose(rows, anchors)` for every block of rows and every block of anchors that agree in `keys`.

    Both sides are dealt into blocks by their id, so a key that holds most rows
    becomes many blocks of the usual size.
    """
    def blocks(frame, size, name):
        return frame.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias(name))

    grid = checkpointed(blocks(rows, ROW_BLOCK, "down").join(blocks(anchors, ANCHOR_BLOCK, "across"), keys))

    def dealt(frame, own, count, other, others):
        return (frame.join(grid, keys).withColumn(own, F.pmod(F.xxhash64("vec_id"), count))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)))
                .select(*(F.col(c).alias(c) for c in (*frame.columns, "i", "j"))))

    place = [*keys, "i", "j"]
    return (dealt(rows, "i", "down", "j", "across").groupBy(*place)
            .cogroup(dealt(anchors, "j", "across", "i", "down").groupBy(*place)).applyInPandas(choose, schema))


def best(found: DataFrame, groups: list[str], count: int) -> DataFrame:
    """The `count` highest scores of each group, ties by smaller id; Spark keeps as many of each task before it shuffles."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score within a window below it.

    `vectors` has vec_id, embedding and label; `anchors` has the vec_id of the rows
    to mine for. Components become floor(scale * x), so scores are exact
    integers, and ties go to the smaller vec_id. An anchor's positives are its
    `positives` best other rows of the same label. A negative for a positive with
    score s has another label and a score from least_percent * s / 100 up to s.

    The scores of an anchor's positives cut the range below them into disjoint
    slots. Every task keeps the best `negatives` of each slot, and so does the merge of
    the tasks. A positive's window is its own slot and some of those
    below, so the slots' lists, read downwards from there, answer all overlapping windows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without vec_id or label, or with a vector that is null
    or holds null or non-finite components, take no part. Vectors of different lengths have no score
    with each other. Of rows that share a vec_id the smallest label and vector count.
    An anchor without positives or without rows in a window has no rows.
    """
    rows = checkpointed(whole_vectors(vectors, scale))
    chosen = checkpointed(rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"))

    def nearest(rows, anchors):
        if not len(rows) or not len(anchors):
            return pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}).astype("int64")
        found, ids = scores(rows, anchors), rows["vec_id"].to_numpy()
        out = []
        for anchor, line in zip(anchors["vec_id"].tolist(), found):
            near = np.lexsort((ids, -line))[:positives + 1]
            near = near[ids[near] != anchor][:positives]
            out.append(pd.DataFrame({"anchor_id": anchor, "vec_id": ids[near], "score": line[near]}))
        return pd.concat(out)

    pairs = "anchor_id long, vec_id long, score long"
    near = best(compare(rows, chosen, ["label", "size"], nearest, pairs), ["anchor_id"], positives)
    # At most `positives` entries for an anchor, the best first.
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("limits"))
    limits = checkpointed(limits)
    mined = chosen.join(limits, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "units", "size", F.transform("limits", lambda x: x["score"]).alias("limits"))

    def in_slots(rows, anchors):
        out = [pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []}).astype("int64")]
        if len(rows) and len(anchors):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, label, tops, line in zip(anchors["vec_id"].tolist(), anchors["label"], anchors["limits"], scores(rows, anchors)):
                rising = np.unique(tops)
                lowest = rising[rising >= 0].min(initial=np.iinfo(np.int64).max)
                fit = np.flatnonzero((line <= rising[-1]) & (100 * line >= least_percent * lowest) & (labels != label)) if rising[-1] >= 0 else []
                if len(fit):
                    slot = np.searchsorted(rising, line[fit])
                    order = np.lexsort((ids[fit], -line[fit], slot))
                    fit, slot = fit[order], slot[order]
                    first = np.searchsorted(slot, slot)
                    fit, slot = (x[np.arange(len(slot)) - first < negatives] for x in (fit, slot))
                    out.append(pd.DataFrame({"anchor_id": anchor, "slot": slot, "vec_id": ids[fit], "score": line[fit]}))
        return pd.concat(out)

    slots = best(compare(rows, mined, ["size"], in_slots, "anchor_id long, slot long, vec_id long, score long"),
                 ["anchor_id", "slot"], negatives)
    # At most positives * negatives entries for an anchor, from the highest score down.
    ordered = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id", "score"))).alias("found"))
    each = limits.join(ordered, "anchor_id").select("anchor_id", "found", F.explode("limits").alias("positive"))
    top = F.col("positive.score")
    window = F.slice(F.filter("found", lambda x: (x["score"] <= top) & (x["score"] * 100 >= top * least_percent)), 1, negatives)
    return (each.select("anchor_id", "positive", F.posexplode(window).alias("at", "negative"))
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("negative.score").alias("negative_score")))
