"""Recurring passages removed from documents, located by Aho-Corasick automata."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.recurrence import Windows, covered, repeats, with_versions
from tallyspark.llm.text import map_texts, text_bytes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def locate(segments: list[tuple[int, int, bytes]], width: int) -> list[tuple[int, int, int]]:
    """The windows of segments (doc_id, start, words) that also stand in a document with a smaller id.

    Phrases of `width` words that several documents hold are confirmed first and
    compiled into one automaton with the smallest id that holds each; then every
    segment streams through it. Words are numbered within the shard, so a match
    is a match of whole words. A segment that a smaller id holds word for word recurs
    as a whole: it is settled at once and keeps its phrases out of the automaton.
    """
    lowest: dict[bytes, int] = {}
    for doc, _, words in segments:
        lowest[words] = min(doc, lowest.get(words, doc))
    found = [(doc, start, words.count(b" ") + 2 - width) for doc, start, words in segments if lowest[words] < doc]
    numbers: dict[bytes, int] = {}
    rows = [(doc, start, tuple([numbers.setdefault(w, len(numbers)) for w in words.split()]))
            for doc, start, words in segments if lowest[words] == doc]
    first: dict[tuple[int, ...], int] = {}
    recurring: dict[tuple[int, ...], int] = {}
    for doc, _, words in rows:
        for i in range(len(words) - width + 1):
            phrase = words[i:i + width]
            if doc != (low := first.setdefault(phrase, doc)):
                recurring[phrase] = min(low, doc)
                first[phrase] = min(low, doc)
    if not recurring:
        return found
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for phrase, doc in recurring.items():
        automaton.add_word(phrase, doc)
    automaton.make_automaton()
    for doc, start, words in rows:
        run = None
        for end, low in automaton.iter(words):
            if low < doc:
                at = start + end - width + 1
                if run and at == run[1]:
                    run[1] += 1
                else:
                    if run:
                        found.append((doc, run[0], run[1] - run[0]))
                    run = [at, at + 1]
        if run:
            found.append((doc, run[0], run[1] - run[0]))
    return found


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """`text` without the words of each span [from, to), and without the space after them."""
    if not spans:
        return text
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    at, parts = 0, []
    for a, b in spans:
        parts.append(text[at:starts[a]])
        at = starts[b]
    return b"".join([*parts, text[at:]])


def remove_recurring_phrases(docs: DataFrame, width: int = 13) -> DataFrame:
    """`docs` without the passages that a document with a smaller id holds too.

    Words are runs of anything but ASCII white space. Every word covered by
    `width` consecutive words that also stand in a document with a smaller
    doc_id is removed, with the space after it; all windows are judged on the given
    texts. Returns every row of `docs` with doc_id and text, its other columns in the
    struct `rest`, and n_words, n_removed and spans (removed word ranges [first, last]).
    A null or empty text has no words and comes back empty; rows of one doc_id do
    not count as copies of each other; a row without doc_id keeps all its words.
    """
    kind = Windows("word", width, gram=min(4, width), within=False)
    def kept(rows):
        out = {"doc_id": rows["doc_id"], "text": [], "rest": rows["rest"], "n_words": [], "n_removed": [], "spans": []}
        for text, runs in zip(rows["text"], rows["runs"]):
            spans = covered(runs, width)
            out["text"].append(without_words(text, spans))
            out["n_words"].append(len(text.split()))
            out["n_removed"].append(sum(b - a for a, b in spans))
            out["spans"].append([{"first": a, "last": b - 1} for a, b in spans])
        return out

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"),
                        F.struct(*(others or [F.lit(None).cast("int").alias("none")])).alias("rest"))
    texts = with_versions(texts)
    runs = repeats(texts, kind, lambda segments: locate(segments, width))
    rest = texts.schema["rest"].dataType.simpleString()
    return (map_texts(texts.join(runs, [c for c in ("doc_id", "version") if c in texts.columns], "left"), kept,
                      f"doc_id long, text binary, rest {rest}, n_words long, n_removed long, "
                      "spans array<struct<first: long, last: long>>")
            .withColumn("text", F.col("text").cast("string")))
