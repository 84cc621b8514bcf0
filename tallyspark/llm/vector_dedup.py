"""Near-equal embeddings, compared within the cells of a spherical k-means."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.session import checkpointed

#: Vectors that the cell centres are fitted on, at most about this many.
FIT_VECTORS = 20_000
#: A vector visits each cell that a neighbour at the threshold reaches by a step of up to this many
#: standard deviations towards it.
REACH = 1.5
#: Vectors on either side of one product.
BLOCK = 2000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; scaled by their largest component first, so that squares cannot overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Centres of `cells` groups of unit vectors, assigned by cosine."""
    centres = vectors[np.random.default_rng(7).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each unit vector, and the cells (a mask) where its neighbours may live.

    A neighbour at cosine `least` lies a fixed distance off, in any direction. Along the line between
    two centres that distance is spread with the deviation sqrt(1 - least^2) / sqrt(dimensions - 1).
    More and closer cells therefore mean more visits, and the share of neighbours found does not fall.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    squares = (centres ** 2).sum(axis=1)
    apart = np.sqrt(np.maximum(squares[home][:, None] + squares - 2 * centres[home] @ centres.T, 0))
    step = REACH * math.sqrt(max(1 - least * least, 0) / max(vectors.shape[1] - 1, 1))
    mask = least * (near.max(axis=1, keepdims=True) - near) <= step * apart
    mask[np.arange(len(home)), home] = True
    return home, mask


def compare_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the residents and all vectors of one block of a cell.

    Returns, by vector, how many others it is linked with as far as this block
    settles that, and links that connect what is linked. A pair that both
    home cells see is counted once by each side in its own cell.
    """
    own, others = rows[rows["resident"]], rows[~rows["resident"]]
    a, b = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
    close = np.stack(own["unit"]) @ np.stack(others["unit"]).T >= least if len(own) and len(others) else np.zeros((0, 0), bool)
    x, y = np.nonzero(close)
    x, y = x[a[x] != b[y]], y[a[x] != b[y]]
    if not len(x):
        return pd.DataFrame({"vec_id": [], "links": [], "low": []}).astype("int64")
    copies, copies_own = others["copies"].to_numpy(), own["copies"].to_numpy()
    # Each resident and cell it visits, as one number.
    homes, cell = np.unique(others["home"].to_numpy(), return_inverse=True)
    visits = np.repeat(np.arange(len(own)), own["cells"].map(len)), np.concatenate(own["cells"].to_list())
    known = np.isin(visits[1], homes)
    visited = visits[0][known] * len(homes) + np.searchsorted(homes, visits[1][known])
    unseen = ~np.isin(x * len(homes) + cell[y], visited)
    ids = np.concatenate([a[x], b[y][unseen]])
    links = np.concatenate([copies[y], copies_own[x][unseen]])

    parent: dict[int, int] = {}

    def root(v):
        while parent.setdefault(v, v) != v:
            parent[v] = v = parent[parent[v]]
        return v

    for v, w in zip(a[x].tolist(), b[y].tolist()):
        v, w = root(v), root(w)
        if v != w:
            parent[max(v, w)] = min(v, w)
    counted = pd.DataFrame({"vec_id": ids, "links": links}).groupby("vec_id", as_index=False).sum()
    missing = [v for v in parent if v not in set(counted["vec_id"])]
    counted = pd.concat([counted, pd.DataFrame({"vec_id": missing, "links": [0] * len(missing)}).astype("int64")])
    return counted.assign(low=[root(v) for v in counted["vec_id"].tolist()]).astype("int64")


def link_near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of `least` or more.

    `vectors` has vec_id, embedding and label. Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable, itself
    included) and kept (vec_id = component_id), one row for each given row.
    Without a label, or with a vector that is null, zero, of another length than
    most, or holds null or non-finite components, a row links with nothing; a
    row without vec_id is kept and takes no part.

    Equal vectors are compared once and counted as often as they occur. The cells
    are about the square root of the number of vectors; their centres are fitted
    on FIT_VECTORS vectors. A vector is a resident of the nearest cell and a visitor
    of all others that its neighbours may live in (see `visited_cells`), and each cell
    compares its residents with everyone in it, in blocks of BLOCK by BLOCK.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    lengths = rows.where(sound).groupBy(F.size("embedding").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if common is None:
        return alone
    sound &= F.size("embedding") == common["size"]
    distinct = checkpointed(rows.where(sound).groupBy("label", "embedding")
                            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    n = distinct.count()
    order = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < F.lit(math.ceil((1 << 20) * min(1, FIT_VECTORS / n)))
    sample = np.array([r[0] for r in distinct.where(order).select("embedding").limit(2 * FIT_VECTORS).collect()])
    if not len(sample):
        sample = np.array([distinct.select("embedding").first()[0]])
    centres = vectors.sparkSession.sparkContext.broadcast(spherical_kmeans(unit(sample), math.ceil(math.sqrt(n) / 4)))

    def assign(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                units = unit(np.stack(rows["embedding"]))
                home, visits = visited_cells(units, centres.value, least)
                yield rows.drop(columns="embedding").assign(unit=list(units), cells=[np.flatnonzero(v) for v in visits],
                                                            home=home.astype("int64"))

    label = distinct.schema["label"].dataType.simpleString()
    placed = checkpointed(distinct.mapInPandas(
        assign, f"label {label}, vec_id long, copies long, unit array<double>, cells array<long>, home long"))
    inside = placed.withColumn("cell", F.explode("cells"))
    blocks = inside.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    inside = inside.join(blocks, ["label", "cell"])
    own = F.pmod(F.xxhash64("vec_id"), "blocks")
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    both = (inside.where("cell = home").select("*", own.alias("i"), each.alias("j"), F.lit(True).alias("resident"))
            .unionByName(inside.select("*", each.alias("i"), own.alias("j"), F.lit(False).alias("resident"))))
    found = checkpointed(both.groupBy("label", "cell", "i", "j").applyInPandas(
        lambda rows: compare_block(rows, least), "vec_id long, links long, low long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    named = (distinct.join(counts, "vec_id", "left")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "vec_id").alias("component")))
    held = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    linked = (held.where("sound").join(named, ["label", "embedding"])
              .select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                      (F.col("vec_id") == F.col("component")).alias("kept")))
    return linked.unionByName(held.where("not sound").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept")))
