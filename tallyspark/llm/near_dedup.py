"""Near-duplicate documents, found with SuperMinHash signatures and confirmed on full shingle sets."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.recurrence import mixed, run_hashes
from tallyspark.llm.text import Cache, map_texts, text_bytes, word_hashes
from tallyspark.session import checkpointed

#: A band of ROWS slots agrees with the probability similarity ** ROWS. At a similarity of
#: 0.85 no band of a pair agrees in 4 of 10**8 cases, at 0.8 in 2 of 10**5.
BANDS, ROWS = 36, 6
#: Shingles on each side of a cell, in which part of a bucket is compared.
CELL_SHINGLES = 1 << 20


def shingles(texts: list[bytes], width: int, hashes: dict) -> list[np.ndarray]:
    """The distinct `width`-word shingles of each text, hashed and sorted; a shorter text is one shingle."""
    words = [text.lower().split() for text in texts]
    flat = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64)
    hashed, at, out = run_hashes(flat), 0, []
    for ws in words:
        starts = np.arange(at, at + max(len(ws) - width + 1, min(len(ws), 1)))
        out.append(np.unique(hashed(starts, np.minimum(starts + width, at + len(ws)))))
        at += len(ws)
    return out


def superminhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """The SuperMinHash signature of a set of hashed elements.

    Each element deals its ranks 0, 1, 2, ... to the slots in an order of its own,
    and a slot keeps the smallest rank and fraction it is dealt. All
    elements deal one rank at a time; once every slot has a value, higher ranks
    cannot win any more and the dealing stops.
    """
    signature = np.full(slots, np.iinfo(np.uint64).max)
    order = None
    everyone = np.arange(len(elements))
    for rank in range(slots):
        draw = mixed(elements + np.uint64((rank + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        pick = rank + ((draw >> np.uint64(40)) % np.uint64(slots - rank)).astype(np.int64)
        if rank == 0:
            slot = pick
        else:
            if order is None:  # what the first deal left behind
                order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                order[everyone, first] = 0
                order[:, 0] = first
            slot = order[everyone, pick].astype(np.int64)
            order[everyone, pick] = order[:, rank]
            order[:, rank] = slot
        first = pick if rank == 0 else first
        value = np.uint64(rank << 32) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, slot, value)
        if signature.max() < np.uint64((rank + 1) << 32):
            break
    return signature


def signatures(texts: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) of each text; set_a and set_b name the whole set."""
    hashes = word_hashes()
    weights = mixed(np.arange(1, ROWS + 1, dtype=np.uint64))
    number = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(99))

    def sign(rows):
        sets = shingles(rows["text"], width, hashes)
        signed = [superminhash(s, BANDS * ROWS) if len(s) else None for s in sets]
        bands = [None if s is None else
                 mixed((mixed(s.reshape(BANDS, ROWS)) * weights).sum(axis=1, dtype=np.uint64) + number).view(np.int64)
                 for s in signed]
        return {"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets], "bands": bands,
                "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "set_b": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]}

    return map_texts(texts, sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share `percent` % of their union or more."""
    hashes = word_hashes()
    sets = Cache(lambda text: shingles([text], width, hashes)[0], entries=2000)

    def compare(rows):
        out = []
        for one, two in zip(rows["text"], rows["other"]):
            x, y = sets[one], sets[two]
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return {"a": rows["a"], "b": rows["b"], "close": out}

    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), "text"), "a"))
    return map_texts(both, compare, "a long, b long, close boolean").where("close").select("a", "b")


def joined_in_cells(cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between components that meet in a cell, found on full shingle sets.

    `cells` has cell, doc, component, asks and text. Rows that ask are compared with all
    others of their cell; once two components are linked, they count as one, so a
    cell gives fewer links than it has rows.
    """
    hashes = word_hashes()

    def compare(cell: pa.Table) -> pa.Table:
        sets = shingles(cell["text"].to_pylist(), width, hashes)
        docs, label = cell["doc"].to_numpy(), cell["component"].to_numpy().copy()
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        held, links = np.zeros(len(codes), np.int64), []
        for k in np.flatnonzero(cell["asks"].to_numpy()):
            if (label == label[k]).all():
                break
            own = codes[ends[k] - sizes[k]:ends[k]]
            held[own] = 1
            total = np.r_[0, np.cumsum(held[codes])]
            shared = total[ends] - total[ends - sizes]
            held[own] = 0
            close = np.flatnonzero((label != label[k]) & (100 * shared >= percent * (sizes + sizes[k] - shared)))
            others, first = np.unique(label[close], return_index=True)
            links += [(docs[k], docs[i]) for i in close[first]]
            label[np.isin(label, others)] = label[k]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.groupBy("cell").applyInArrow(compare, "a long, b long")


def unsettled_cells(members: DataFrame) -> DataFrame:
    """(cell, doc, component, asks): who still has to be compared in buckets of several components.

    `members` has bucket, doc, component and n_shingles. All but the largest component of a
    bucket ask. Buckets with the same members are one. A large bucket becomes a grid of cells, so
    that each asking part meets each part of the bucket in a cell of bounded size.
    """
    parts = members.groupBy("bucket", "component").agg(
        F.sum("n_shingles").alias("size"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("who"))
    grids = (parts.groupBy("bucket").agg(
        F.count("*").alias("kinds"), F.max_by("component", "size").alias("largest"), F.sum("n").alias("n"),
        F.bit_xor("who").alias("who"), F.ceil(F.sum("size") / CELL_SHINGLES).alias("columns"),
        F.ceil((F.sum("size") - F.max("size")) / CELL_SHINGLES).alias("rows"))
        .where("kinds > 1").groupBy("who", "n").agg(F.min(F.struct("bucket", "largest", "rows", "columns")).alias("grid"))
        .select("grid.*"))
    row, column = F.pmod(F.xxhash64("doc"), "rows"), F.pmod(F.xxhash64("doc", F.lit(1)), "columns")
    asks = F.col("component") != F.col("largest")

    def cell(i, j):
        return F.struct("bucket", i.alias("row"), j.alias("column"))

    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda i: cell(i, column))
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda j: cell(row, j))
    return members.join(checkpointed(grids), "bucket").select(
        F.explode(F.when(asks, F.array_union(down, across)).otherwise(down)).alias("cell"), "doc", "component",
        asks.alias("asks"))


def link_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets that share `percent` % of their union or more.

    Returns doc_id, n_shingles (size of the set of distinct `width`-word shingles
    of the text with A-Z lower-cased), component_id (smallest doc_id reachable by
    links, the document's own included) and kept (doc_id = component_id), one row
    for each row of `docs`. A shorter text is one shingle; a null or empty
    text has none and links with nothing. Rows of one doc_id count as one
    document; a row without doc_id is kept and has no component.

    Equal sets are one node from the start. Sets that share a band of their
    signatures are compared bucket by bucket: first the smallest member of each bucket with
    all others, which settles large groups of copies at one comparison for each member.
    Where several components are left in a bucket, all but the largest
    are compared with every member, so no link between components is missed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    signed = checkpointed(signatures(texts, width))
    same = ["set_a", "set_b", "n_shingles"]
    sets = checkpointed(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                        .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")))
    members = sets.select("doc", "n_shingles", F.explode("bands").alias("bucket"))
    first = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct("doc", "n_shingles")).alias("first"))
             .where("n > 1").select("bucket", "first"))
    members = checkpointed(members.join(first, "bucket").where("doc != first.doc"))
    pairs = checkpointed(
        members.where(100 * F.least("n_shingles", "first.n_shingles")
                      >= percent * F.greatest("n_shingles", "first.n_shingles"))
        .select(F.col("first.doc").alias("a"), F.col("doc").alias("b")).distinct())
    near = members.select(F.explode(F.array("doc", "first.doc")).alias("doc_id")).distinct()
    pool = checkpointed(texts.join(near, "doc_id").dropDuplicates(["doc_id"]))
    links = checkpointed(confirmed(pairs, pool, width, percent))

    groups = components(links).withColumnRenamed("node", "doc")
    named = (members.drop("first").join(groups, "doc", "left")
             .withColumn("component", F.coalesce("component", "doc")))
    cells = unsettled_cells(named).join(pool.withColumnRenamed("doc_id", "doc"), "doc")
    more = checkpointed(joined_in_cells(cells, width, percent))
    if not more.isEmpty():
        groups = components(links.unionByName(more)).withColumnRenamed("node", "doc")
    named = sets.join(groups, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    return (signed.join(named, same, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
