"""SentencePiece encoding and decoding by an Aho-Corasick automaton and a single Viterbi pass."""

from __future__ import annotations

import re
from array import array
from itertools import groupby

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import Cache, map_texts, text_bytes

SPACE = "▁"


class Pieces:
    """The vocabulary of a SentencePiece model file, with its pieces in an automaton.

    A unigram model gives a text the pieces with the largest total score. A BPE model
    gives it those that its merges lead to: of all segmentations, the one whose
    neighbouring pieces stay apart when merged by themselves. One
    pass finds either: the automaton's output links give the pieces that end at a
    position, and the best score up to it is relaxed with each of them.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.scores = [model.get_score(i) for i in range(len(self.texts))]
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.ids = {t: i for i, t in enumerate(self.texts)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        # In a BPE file the scores are the order of merges: whole numbers, none above 0.
        self.merges = all(s == int(s) and s <= 0 for s in self.scores)
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (i, len(text), self.scores[i]))
        self.automaton.make_automaton()
        self.letters = {t for t in self.ids if len(t) == 1}
        self.apart = Cache(self.stay_apart)
        self.words = Cache(self.segment)

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        one, two = self.texts[pair[0]], self.texts[pair[1]]
        return one + two not in self.ids and self.merged(one + two) == [one, two]

    def merged(self, text: str) -> list[str]:
        """A short text merged step by step, the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                        if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def segment(self, word: str) -> bytes:
        """The ids of a run of text that no piece reaches across, as little-endian unsigned 32-bit."""
        if self.letters.issuperset(word):
            return array("I", self.best_path(word)).tobytes()
        ids: list[int] = []  # characters that no piece holds become bytes, or unknown
        for known, part in groupby(word, self.letters.__contains__):
            part = "".join(part)
            ids += (self.best_path(part) if known else [self.bytes[b] for b in part.encode()] if self.bytes
                    else [self.unknown])
        return array("I", ids).tobytes()

    def best_path(self, word: str) -> list[int]:
        """The Viterbi path through the pieces that the automaton finds in `word`."""
        pieces: list[int | None] = [-1] + [None] * len(word)
        scores = [0.0] * (len(word) + 1)
        apart, merges = self.apart, self.merges
        for last, (piece, size, score) in self.automaton.iter(word):
            end, start = last + 1, last + 1 - size
            before = pieces[start]
            if before is None:
                continue
            if merges:  # one way only leads to each position
                if pieces[end] is None and (before < 0 or apart[before, piece]):
                    pieces[end] = piece
            elif pieces[end] is None or scores[start] + score > scores[end]:
                pieces[end], scores[end] = piece, scores[start] + score
        ids, at = [], len(word)
        while at:
            ids.append(pieces[at])
            at -= len(self.texts[pieces[at]])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text: blanks become a visible mark, and one is put before the text."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.words.__getitem__, re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)))

    def decode(self, ids: bytes) -> str:
        """The text that encode() was given; a visible mark in it comes back as a blank."""
        known = {i: bytes([b]) for b, i in self.bytes.items()}
        parts = [known.get(i) or self.texts[i].encode() for i in np.frombuffer(ids, "<u4").tolist()]
        return b"".join(parts).decode(errors="replace").replace(SPACE, " ")[1:]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_pieces and ids (binary, little-endian unsigned 32-bit) of each text under a SentencePiece model.

    A null or empty text has no pieces. One row for each row of `docs`.
    """
    lazy: list[Pieces] = []

    def encode(rows):
        if not lazy:
            lazy.append(Pieces(model))
        ids = [lazy[0].encode(text.decode()) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "n_pieces": [len(x) // 4 for x in ids], "ids": ids}

    return map_texts(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), encode,
                     "doc_id long, n_pieces long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of rows with doc_id and ids, as encode_pieces() makes them; null ids give an empty text."""
    lazy: list[Pieces] = []

    def decode(rows):
        if not lazy:
            lazy.append(Pieces(model))
        return {"doc_id": rows["doc_id"], "text": [lazy[0].decode(x) for x in rows["text"]]}

    return map_texts(encoded.select("doc_id", text_bytes("ids").alias("text")), decode, "doc_id long, text string")
