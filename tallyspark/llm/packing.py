"""Documents packed into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import Cache, map_texts, text_bytes
from tallyspark.session import checkpointed

#: How the word tokenizer's file splits a text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Pieces that one task packs together.
GROUP_PIECES = 100_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


def word_tokenizer(path: str):
    """A function from chunks without ASCII white space to their token ids, as little-endian bytes.

    The tokenizer lower-cases, splits and merges. In Latin letters the first two are
    plain string work, so such chunks go word by word, each word once, to its
    merge model; any other chunk goes through the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merge, letters = tokenizer.model.tokenize, _byte_letters()
    plain = regex.compile(r"[!-~\u00a1-\u012f\u0131-\u024f]+")
    parts = regex.compile(WORD_PATTERN)

    def word_ids(word: bytes) -> bytes:
        tokens = merge(word.decode() if word.isascii() else word.decode("latin-1").translate(letters))
        return array("I", [t.id for t in tokens]).tobytes()

    words = Cache(word_ids)

    def encode(chunk: bytes) -> bytes:
        if chunk.isalpha():
            return words[chunk.lower()]
        text = chunk.decode()
        if plain.fullmatch(text) and "<|" not in text:
            return b"".join([words[part.encode()] for part in parts.findall(text.lower())])
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1) -> DataFrame:
    """Documents as token ids, cut into pieces of `capacity` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before it),
    length and ids (binary, little-endian unsigned 32-bit). The id `end` closes
    every document, so a null or empty text is one piece of one token.
    """
    lazy: list[Cache] = []

    def cut(rows):
        if not lazy:
            lazy.append(Cache(word_tokenizer(tokenizer)))
        ids = lazy[0]
        out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
        for doc, text in zip(rows["doc_id"], rows["text"]):
            tokens = b"".join([*map(ids.__getitem__, text.split()), end.to_bytes(4, "little")])
            for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                piece = tokens[at:at + 4 * capacity]
                for key, value in (("doc_id", doc), ("piece", k), ("start", k * capacity),
                                   ("length", len(piece) // 4), ("ids", piece)):
                    out[key].append(value)
        return out

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_texts(texts, cut, "doc_id long, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, none above `capacity`.

    An item goes where the sum over all gaps g of (open sequences with g free
    tokens) squared becomes smallest, so that no gap gets common and some
    sequence is always left that an item fills exactly. Longest items come first.
    """
    open_with = np.zeros(capacity + 1, np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Leaving gap g for gap g - size changes the sum by 2 (N[g - size] - N[g]) + 2; a full sequence counts no more.
        cost = open_with[:capacity + 1 - size] - open_with[size:]
        cost[0] = -open_with[size] - 1
        cost = np.where(open_with[size:] > 0, cost, np.iinfo(np.int64).max)
        gap = size + int(cost.argmin()) if len(cost) else capacity
        if not open_with[gap]:
            gap, number = capacity, made
            made += 1
        else:
            number = stacks[gap].pop()
            open_with[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            stacks[gap - size].append(number)
            open_with[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """`pieces` (doc_id, piece, length, any more) with sequence_id and offset, in sequences of `capacity` tokens.

    Pieces are dealt evenly into groups of about `group_pieces`, which are packed
    apart; a group leaves at most a few sequences partly filled. Sequences
    have no gaps before or between their pieces. Given columns named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups, group = max(1, round(pieces.count() / group_pieces)), "deal"
    while group in pieces.columns:
        group += "_"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"])
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.drop(columns=group).assign(
            sequence_id=sequence * groups + rows[group].to_numpy(), offset=offset)

    deal = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return (pieces.withColumn(group, deal).groupBy(group)
            .applyInPandas(place, f"{columns}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Where every token of `docs` goes: token_pieces() without the ids, with their crc32, packed by pack()."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(checkpointed(pieces), capacity)
