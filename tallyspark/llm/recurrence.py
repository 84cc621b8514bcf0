"""Passages that stand in more than one place of a corpus.

A text is a row of symbols (words or bytes) and its windows are all runs of
`width` consecutive symbols. Each window is named by the smallest hash among
its `gram`-symbol parts, so equal windows have equal names wherever they stand,
and neighbouring windows mostly share theirs: one row for each stretch of
windows of one name, instead of one for each window, goes through the shuffle.
Only stretches whose name occurs in several places have their text looked at.
Where one name stands for very many windows, as with a common phrase in ever new
surroundings, each of its windows goes under a name of its own, so no task holds them all.

Copies that meet within one step of a scan are settled there, so a passage that
a third of all documents share sends one row for each step, not one for each
document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.text import map_texts, word_hashes
from tallyspark.session import checkpointed

#: Windows of a longer document are taken in pieces of this many.
PIECE = 1 << 20
#: Symbols that the stretches of one name may hold together; beyond it, their windows are named one by one.
CROWDED = 1 << 21
#: Bits of a name that are shuffled. Names only bring together what may be equal, so two that coincide cost a comparison, no result.
NAME_BITS = 40
#: Bits of a start that tell its place in a text; the version of a text stands above them.
VERSION = 40
PLACE = (1 << VERSION) - 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass(frozen=True)
class Windows:
    """What a window is, and which of two equal ones came first.

    within: equal windows of one document count too, the earlier start first;
    else only those of documents with different ids.
    """

    unit: str  # word or byte
    width: int
    gram: int
    within: bool


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(symbols: np.ndarray) -> Callable:
    """A function (starts, ends) -> hashes of those runs of `symbols`, each in constant time."""
    power = np.full(len(symbols) + 1, _BASE)
    power[0] = 1
    inverse = np.full(len(symbols) + 1, _INVERSE)
    inverse[0] = 1
    np.cumprod(power, out=power)
    np.cumprod(inverse, out=inverse)
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(mixed(symbols + np.uint64(1)) * power[:-1], out=total[1:])
    return lambda starts, ends: mixed((total[ends] - total[starts]) * inverse[starts])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def with_versions(texts: DataFrame) -> DataFrame:
    """`texts`, with a column `version` that tells different texts of one doc_id apart if any doc_id is repeated."""
    again = checkpointed(texts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return texts
    number = F.pmod(F.xxhash64("text"), F.lit(1 << 22))
    return (texts.join(again.withColumn("again", F.lit(True)), "doc_id", "left")
            .withColumn("version", F.when(F.col("again"), number).otherwise(0)).drop("again"))


def stretches(texts: list[bytes], ids: list[int], kind: Windows, hashes: dict, versions: list[int] | None = None) -> dict:
    """The stretches of equally named windows of some documents.

    The shape is 4 for each window, and 2 if the stretch may hold equal windows by itself,
    and 1 if it also stands earlier among these documents. In that case it is settled:
    all its windows are repeats, and none is the first of its kind.
    """
    pieces, doc, offset, weight = [], [], [], 0
    columns = ("name", "doc_id", "start", "shape")
    found = []
    for text, one, version in zip(texts, ids, versions or [0] * len(ids)):
        if kind.unit == "byte":
            symbols = np.frombuffer(text, np.uint8)
        else:
            words = text.split()
            symbols = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        for at in range(0, len(symbols) - kind.width + 1, PIECE):
            pieces.append(symbols[at:at + PIECE + kind.width - 1])
            doc.append(one)
            offset.append(at + (version << VERSION))
            weight += len(pieces[-1])
            if weight > 2 * PIECE:
                found.append(stretches_of(pieces, doc, offset, kind))
                pieces, doc, offset, weight = [], [], [], 0
    if pieces:
        found.append(stretches_of(pieces, doc, offset, kind))
    return {c: np.concatenate([f[i] for f in found]) if found else [] for i, c in enumerate(columns)}


def stretches_of(pieces: list[np.ndarray], docs: list[int], offsets: list[int], kind: Windows) -> tuple:
    symbols = np.concatenate(pieces).astype(np.uint64)
    sizes = np.array([len(x) for x in pieces])
    ends = np.cumsum(sizes)
    hashed, span = run_hashes(symbols), kind.width - kind.gram + 1
    at = np.arange(len(symbols) - kind.gram + 1)
    grams = hashed(at, at + kind.gram)
    # The smallest gram of each window, the leftmost of equals: high bits order, low bits tell the place.
    place, low = at.astype(np.uint64), np.uint64((1 << 23) - 1)
    left = (sliding_min((grams & ~low) | place, span) & low).astype(np.int64)
    of = np.repeat(np.arange(len(pieces)), sizes)[:len(left)]
    window = np.flatnonzero(at[:len(left)] + kind.width <= ends[of])
    names = grams[left[window]]
    new = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (of[window][1:] != of[window][:-1])])
    n = np.diff(np.r_[new, len(window)])
    first, piece = window[new], of[window[new]]
    content = hashed(first, first + n - 1 + kind.width)
    doc = np.array(docs, np.int64)[piece]
    start = first - (ends - sizes)[piece] + np.array(offsets)[piece]
    several = np.zeros(len(n), bool)
    if kind.within:  # the name stands twice in the stretch
        right = low - (sliding_min((grams & ~low) | (low - place), span) & low)
        several = left[first] != right[first + n - 1].astype(np.int64)

    order = np.lexsort((start, doc, content)) if kind.within else np.lexsort((doc, content))
    head = np.r_[True, content[order][1:] != content[order][:-1]]
    leader = order[head][np.cumsum(head) - 1]
    later = doc[order] > doc[leader]
    if kind.within:
        later |= (doc[order] == doc[leader]) & (start[order] > start[leader])
    settled = np.zeros(len(order), bool)
    settled[order] = later
    # Settled stretches need no partner: any name will do, and these spread them evenly.
    name = np.where(settled, mixed(content + doc.astype(np.uint64) * _BASE), names[new])
    return name.view(np.int64), doc, start, n * 4 + several * 2 + settled


def cut(text: bytes, kind: Windows, runs: list[tuple[int, int]]) -> list[bytes]:
    """The text that the windows of each run (start, count) cover; words are joined by one space."""
    if kind.unit == "byte":
        return [text[s:s + n - 1 + kind.width] for s, n in runs]
    words = text.split()
    return [b" ".join(words[s:s + n - 1 + kind.width]) for s, n in runs]


def repeats(texts: DataFrame, kind: Windows, judge: Callable) -> DataFrame:
    """(doc_id, runs): the windows of each document that stand earlier too, as runs (start, n).

    `texts` has doc_id (long) and text (binary). `judge(rows) -> rows` gets stretches
    (doc_id, start, body) of whole groups of one name, in order of place, and
    returns runs (doc_id, start, n) of repeated windows. Rows without doc_id take no part.
    With a column `version`, rows of one doc_id are different texts where it differs, and the result has it too.
    """
    hashes = word_hashes()
    keys = [c for c in ("doc_id", "version") if c in texts.columns]
    by_text = [F.shiftright("start", VERSION).alias(c) if c == "version" else F.col(c) for c in keys]

    def scan(rows):
        return stretches(rows["text"], rows["doc_id"], kind, hashes, rows.get("version"))

    found = map_texts(texts.where("doc_id is not null").select(*keys, "text"), scan,
                      "name long, doc_id long, start long, shape long")
    # The bits left out are the low ones, which stand first in a row and pack with the zeros before them.
    found = found.withColumn("name", F.shiftleft(F.xxhash64("name"), 64 - NAME_BITS))
    place = F.struct("doc_id", "start") if kind.within else F.col("doc_id")
    same = Window.partitionBy("name")
    several = (found.withColumns({"first": F.min(place).over(same), "last": F.max(place).over(same),
                                  "symbols": F.sum(F.shiftright("shape", 2) + kind.width).over(same)})
               .where((F.col("first") < F.col("last")) | (F.col("shape") % 4 > 0)))
    # The shape of a stretch under a crowded name is negative, unless it is settled.
    crowded = (F.col("symbols") > CROWDED) & (F.col("shape") % 2 == 0)
    marks = several.groupBy(*by_text).agg(F.collect_list(F.struct(
        "name", "start", F.when(crowded, -F.col("shape")).otherwise(F.col("shape")).alias("shape"))).alias("marks"))

    def bodies(rows):
        out: dict[str, list] = {"name": [], "doc_id": [], "start": [], "n": [], "body": []}
        first: dict[tuple[int, bytes], tuple[int, int]] = {}
        for doc, text, marks in zip(rows["doc_id"], rows["text"], rows["marks"]):
            for name, start, n, body in located(text, marks or [], kind):
                at = (doc, start)
                if body is not None and at < first.setdefault((name, body), at):
                    first[name, body] = at
                for key, value in zip(out, (name, *at, n, body)):
                    out[key].append(value)
        # What also stands earlier among these rows is settled here; it needs no partner, so any name will do.
        size = 2 if kind.within else 1
        for k, body in enumerate(out["body"]):
            doc, start = out["doc_id"][k], out["start"][k]
            if body is not None and first[out["name"][k], body][:size] < (doc, start)[:size]:
                out["body"][k] = None
                out["n"][k] = out["n"][k] or 1
                out["name"][k] = hash((doc, start))
        return out

    # A left join, like the one that brings the result back: both then read one shuffle of the texts.
    segments = map_texts(texts.join(marks, keys, "left"), bodies,
                         "name long, doc_id long, start long, n long, body binary", step=8 << 20)
    grouped = segments.repartition("name").sortWithinPartitions("name", "doc_id", "start")
    return (grouped.mapInArrow(whole_groups(judge, kind.within), "doc_id long, start long, n long")
            .groupBy(*by_text).agg(F.sort_array(F.collect_list(
                F.struct(F.col("start").bitwiseAND(PLACE).alias("start"), "n"))).alias("runs")))


def located(text: bytes, marks: list[dict], kind: Windows) -> Iterator[tuple[int, int, int, bytes | None]]:
    """(name, start, n, body) of the marked stretches of a text; settled ones have no body.

    A stretch under a crowded name comes as single windows, each with n = 0: half of a 128-bit
    hash of the window is its name, the other half its body.
    """
    runs = [(m["start"] & PLACE, 0 if m["shape"] % 2 else abs(m["shape"]) // 4) for m in marks]
    for m, (at, n), body in zip(marks, runs, cut(text, kind, runs)):
        if m["shape"] >= 0:
            yield m["name"], m["start"], m["shape"] // 4, None if m["shape"] % 2 else body
            continue
        for i, window in enumerate(cut(body, kind, [(i, 1) for i in range(n)])):
            digest = xxhash.xxh3_128_digest(window)
            yield int.from_bytes(digest[:8], "little", signed=True), m["start"] + i, 0, digest[8:]


def whole_groups(judge: Callable, within: bool, size: int = 1 << 20) -> Callable:
    """A function for mapInArrow that hands `judge` about `size` bytes of whole groups at a time.

    Settled stretches pass at once. Of windows that are named one by one, the first of each
    group is the first in the corpus, so they are judged as they pass and none is held.
    """
    import pyarrow as pa

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int64())])

    def run(batches):
        held, weight = [], 0
        name, first = None, {}
        for batch in batches:
            passed = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if row[4] is None:
                    passed.append(row[1:4])
                elif row[3] == 0:
                    if row[0] != name:
                        name, first = row[0], {}
                    low = first.setdefault(row[4], row[1:3])
                    if low < row[1:3] if within else low[0] < row[1]:
                        passed.append((*row[1:3], 1))
                else:
                    if weight > size and row[0] != held[-1][0]:
                        yield answer(judge([r[1:] for r in held]))
                        held, weight = [], 0
                    held.append((*row[:3], row[4]))
                    weight += len(row[4])
            yield answer(passed)
        if held:
            yield answer(judge([r[1:] for r in held]))

    def answer(runs):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*runs)] if runs else
                                          [pa.array([], pa.int64())] * 3, schema=schema)

    return run


def covered(runs: list[dict] | None, width: int) -> list[tuple[int, int]]:
    """Maximal spans [from, to) of symbols that the windows of sorted runs cover."""
    spans: list[tuple[int, int]] = []
    for run in runs or []:
        a, b = run["start"], run["start"] + run["n"] - 1 + width
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return spans
