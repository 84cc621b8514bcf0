"""Repeated byte strings removed from documents, found by prefix-free parsing and suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.recurrence import Windows, covered, repeats, with_versions
from tallyspark.llm.text import map_texts, text_bytes


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at `starts` in order of their first `depth` bytes, and where a new string begins."""
    strings = np.lib.stride_tricks.sliding_window_view(text, depth)[starts].view(f"S{depth}").ravel()
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    return order, np.r_[True, ranked[1:] != ranked[:-1]]


def earlier_strings(segments: list[tuple[int, int, bytes]], width: int) -> list[tuple[int, int, int]]:
    """The `width`-byte strings of segments (doc_id, start, bytes) that also start earlier.

    Distinct phrases form a dictionary whose suffixes are sorted once; the parse
    says where each phrase stands. Equal neighbours in suffix order are equal
    strings, and the first place of their phrases is the one that stays.
    """
    phrases: dict[bytes, int] = {}
    parse = [(phrases.setdefault(body, len(phrases)), doc, start) for doc, start, body in segments]
    phrase, doc, start = (np.array(x, np.int64) for x in zip(*parse))
    sizes = np.array([len(x) for x in phrases])
    counts = sizes - width + 1
    begin = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, new = suffix_order(np.frombuffer(b"".join(phrases), np.uint8), begin[of] + within, width)

    by_place = np.lexsort((start, doc, phrase))
    head = by_place[np.r_[True, phrase[by_place][1:] != phrase[by_place][:-1]]]
    low_doc, low_start = doc[head][of], start[head][of] + within
    group = np.cumsum(new) - 1
    ranked = np.lexsort((low_start[order], low_doc[order], group))
    first = order[ranked[np.flatnonzero(new)]][group]
    repeated = np.zeros(len(of), bool)
    repeated[order] = (low_doc[first] < low_doc[order]) | (
        (low_doc[first] == low_doc[order]) & (low_start[first] < low_start[order]))

    found = []
    lead = np.zeros(len(phrase), bool)
    lead[head] = True
    ends = np.cumsum(counts)
    for k, p in enumerate(phrase.tolist()):
        d, s, n = int(doc[k]), int(start[k]), int(counts[p])
        if not lead[k] and (d, s) != (int(doc[head[p]]), int(start[head[p]])):
            found.append((d, s, n))
            continue
        marks = np.flatnonzero(np.diff(np.r_[0, repeated[ends[p] - n:ends[p]], 0]))
        found += [(d, s + int(a), int(b - a)) for a, b in zip(marks[::2], marks[1::2])]
    return found


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Documents without the bytes of any `width`-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or sooner in the same
    document; overlapping repeats count, matches stay within one document, and
    strings are judged on the given texts. Returns doc_id, text (binary: the
    remaining bytes), n_bytes, n_removed and spans (removed ranges [first,
    last]) for every row. A null or empty text has no bytes; repeated rows of one
    doc_id stand at the same places, so neither is earlier; different texts of one doc_id
    come in an order that depends on them alone; a row without doc_id keeps all its bytes.
    """
    kind = Windows("byte", width, gram=min(24, width), within=True)
    def kept(rows):
        out = {"doc_id": rows["doc_id"], "text": [], "n_bytes": [], "n_removed": [], "spans": []}
        for text, runs in zip(rows["text"], rows["runs"]):
            spans, at, parts = covered(runs, width), 0, []
            for a, b in spans:
                parts.append(text[at:a])
                at = b
            out["text"].append(b"".join([*parts, text[at:]]))
            out["n_bytes"].append(len(text))
            out["n_removed"].append(sum(b - a for a, b in spans))
            out["spans"].append([{"first": a, "last": b - 1} for a, b in spans])
        return out

    texts = with_versions(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")))
    runs = repeats(texts, kind, lambda segments: earlier_strings(segments, width) if segments else [])
    return map_texts(texts.join(runs, [c for c in ("doc_id", "version") if c in texts.columns], "left"), kept,
                     "doc_id long, text binary, n_bytes long, n_removed long, "
                     "spans array<struct<first: long, last: long>>")
