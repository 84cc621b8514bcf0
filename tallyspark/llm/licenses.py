"""Licence notices in documents, found through the places of each notice's rarest words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import alphanumeric_words, map_texts, text_bytes

#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening or operative sentences of common notices, and a phrase that each must hold.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    "lgpl": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "lesser general public license"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "mozilla public license"),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", "for any purpose with or without fee"),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",
              "creative commons attribution"),
    "cc0": ("has waived all copyright and related or neighboring rights to this work under CC0 1.0 Universal",
            "cc0 1 0"),
}

#: The part of a template's words that has to match in place.
LEAST_MATCH = 0.8


class NoticeIndex:
    """The rarest words of each template, by document frequency, with their positions in it.

    A template may miss some of its words and still match. Of one position more than it
    may miss, at least one is in place wherever it matches, so the places of these
    words lead to every match, whatever else a text holds.
    """

    def __init__(self, templates: dict[str, tuple[str, str]], frequency: dict[bytes, int]):
        self.words = {name: alphanumeric_words(text.encode()) for name, (text, _) in templates.items()}
        self.keys = {name: alphanumeric_words(key.encode()) for name, (_, key) in templates.items()}
        self.terms = {w for words in self.words.values() for w in words}
        self.anchors: dict[str, list[tuple[bytes, int]]] = {}
        for name, words in self.words.items():
            missing = len(words) - math.ceil(LEAST_MATCH * len(words))
            rarest = sorted(range(len(words)), key=lambda at: (frequency.get(words[at], 0), words[at], at))
            self.anchors[name] = [(words[at], at) for at in rarest[:missing + 1]]

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Templates that stand in `words`, with the part of their words found in place.

        Each place where a template could begin has its words compared and its key
        phrase looked for.
        """
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.terms:
                places[word].append(at)
        found: dict[str, float] = {}
        for name, template in self.words.items():
            key = self.keys[name]
            if not all(word in places for word in key if word in self.terms):
                continue
            for begin in {at - own for word, own in self.anchors[name] for at in places.get(word, ())}:
                there = words[max(begin, 0):begin + len(template)]
                shift = max(-begin, 0)
                part = sum(a == b for a, b in zip(template[shift:], there)) / len(template)
                if part >= LEAST_MATCH and any(there[i:i + len(key)] == key for i in range(len(there))):
                    found[name] = max(part, found.get(name, 0.0))
        return found


def phrase_places(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """Every (position, label) where the words of a phrase stand one after the other."""
    found = []
    for phrase, label in phrases.items():
        at = -1
        while True:
            try:
                at = words.index(phrase[0], at + 1)
            except ValueError:
                break
            if tuple(words[at:at + len(phrase)]) == phrase:
                found.append((at, label))
    return sorted(found)


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and notices of each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Returns doc_id, n_words, n_base (places of `phrases`), first_word and last_word
    (smallest and largest of these, else null), base_labels, labels (those of notices
    too; both distinct, sorted, comma-joined) and score (1 for a phrase, else the
    largest part of a notice found in place, else 0). A null or empty text has none.
    How rare a word is follows from the number of documents that hold it.
    """
    templates = TEMPLATES if templates is None else templates
    wanted = {tuple(alphanumeric_words(p.encode())): label for p, label in (PHRASES if phrases is None else phrases).items()}
    terms = {w for text, _ in templates.values() for w in alphanumeric_words(text.encode())}
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))

    def held(rows):
        counts = Counter(w for text in rows["text"] for w in terms.intersection(alphanumeric_words(text)))
        return {"word": list(counts), "n": list(counts.values())}

    # One row for each word of the templates.
    frequency = {bytes(r["word"]): r["n"] for r in map_texts(texts, held, "word binary, n long")
                 .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index = NoticeIndex(templates, frequency)

    def scan(rows):
        out: dict[str, list] = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}
        for text in rows["text"]:
            words = alphanumeric_words(text)
            base, notices = phrase_places(words, wanted), index.match(words)
            labels = {label for _, label in base}
            for key, value in (("n_words", len(words)), ("n_base", len(base)),
                               ("first_word", base[0][0] if base else None), ("last_word", base[-1][0] if base else None),
                               ("base_labels", ",".join(sorted(labels))), ("labels", ",".join(sorted(labels | set(notices)))),
                               ("score", 1.0 if base else max(notices.values(), default=0.0))):
                out[key].append(value)
        return {"doc_id": rows["doc_id"], **out}

    return map_texts(texts, scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
