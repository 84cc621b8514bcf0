"""Token log-probabilities of documents under a log-bilinear model trained by noise-contrastive estimation."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspark.llm.text import crc_bucket, map_texts, steps, text_bytes
from tallyspark.session import checkpointed

#: The token that closes every document; no word holds a line break.
END = b"\n"
#: Symbols of the neural model: the end and the most frequent words, then classes of other words by
#: their last two bytes, and one class (0) for what is left.
WORDS, CLASSES = 1536, 511
#: Numbers in a word vector, shared noise draws of a batch, and times that all training texts are read.
WIDTH, NOISE, PASSES = 24, 64, 3
#: The most frequent words, at most so many, are looked up in memory.
FREQUENT = 300_000
#: Contexts learned in one step, and steps that are made at least in a pass.
CONTEXTS, STEPS = 100, 500
#: Partitions whose parameters are averaged together, before the averages are.
AVERAGED = 1000


def told(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens of some texts, which of them each token is, and the number of tokens in each text."""
    # A closing space leaves an empty word behind, which serves as the end.
    spaced = pa.array([text + b" " for text in texts], pa.binary()).view(pa.string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(spaced))
    coded, begin = split.values.dictionary_encode(), split.offsets.to_numpy()
    words, which = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
    end = words.index(b"")
    words[end] = END
    # Space before a first word leaves one too, which is none.
    blank = which[begin[:-1]] == end
    return words, np.delete(which, begin[:-1][blank]), np.diff(begin) - blank


@dataclass(frozen=True)
class LogBilinear:
    """log10 P(w | a, b) = first[a, w] + second[b, w] - normaliser[a, b], for the two tokens a, b before w."""

    first: np.ndarray
    second: np.ndarray
    normaliser: np.ndarray

    def score(self, triples: np.ndarray) -> np.ndarray:
        """The log10-probability of each token below the two before it."""
        a, b, w = triples
        return self.first[a, w] + self.second[b, w] - self.normaliser[a, b]


def untrained(share: np.ndarray) -> np.ndarray:
    """A row for each symbol: two context vectors, a word vector and a bias, then the squared steps of each."""
    start = np.random.default_rng(5).normal(0, 0.05, (len(share), 3 * WIDTH))
    return np.c_[start, np.log(share), np.full((len(share), 4), 1e-2)].astype(np.float32)


def move(vectors: np.ndarray, moved: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float = 0.15) -> None:
    """Move distinct `rows` along their gradients, less the more they have moved."""
    total = moved[rows] + np.einsum("ij,ij->i", gradient, gradient)[:, None] / gradient.shape[1]
    moved[rows] = total
    vectors[rows] = vectors.take(rows, axis=0) + gradient * (rate / np.sqrt(total))


def summed(index: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted index, and the sum of the gradients of each."""
    new = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
    return index[new], np.add.reduceat(gradient, new, axis=0)


def learn(state: np.ndarray, triples: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> None:
    """Improve `state` by every triple (two tokens, the next one), each as often as it occurs.

    Noise-contrastive estimation tells each token from NOISE draws of the unigram
    distribution `share`, so training never sums over the vocabulary. Equal triples are
    learned at once, weighted by their number, and all that follows one context shares its
    noise. Few contexts are taken several times, so that they too make STEPS steps.

    A step lays its contexts and the words they meet out as a matrix, so that the sums
    over either are matrix products.
    """
    keys = triples[0].astype(np.int64)
    for part in triples[1:]:
        keys <<= 16
        keys |= part
    keys, times = np.unique(keys, return_counts=True)
    following, times = keys & 0xFFFF, times.astype(np.float32)
    keys >>= 16
    start = np.flatnonzero(np.diff(keys, prepend=-1))
    size, first, second = np.diff(start, append=len(keys)), keys[start] >> 16, keys[start] & 0xFFFF
    seen = np.add.reduceat(times, start)
    log_noise, cumulative = np.log(NOISE * share).astype(np.float32)[:, None], np.cumsum(share)
    cumulative[-1] = 1
    parts = [part.copy() for part in np.split(state, [WIDTH, 2 * WIDTH, *range(3 * WIDTH, state.shape[1])], axis=1)]
    before, after, words, bias, *moved = parts
    met, place = np.zeros(len(share), bool), np.zeros(len(share), np.int64)
    turns = -(-STEPS * CONTEXTS // len(start))
    order = np.concatenate([rng.permutation(len(start)) for _ in range(turns)])
    for at in range(0, len(order), CONTEXTS):
        chosen = np.sort(order[at:at + CONTEXTS])
        a, b, sizes = first[chosen], second[chosen], size[chosen]
        ends = np.cumsum(sizes)
        triple = np.arange(ends[-1]) + np.repeat(start[chosen] - ends + sizes, sizes)
        w, drawn = following[triple], np.searchsorted(cumulative, rng.random(NOISE))
        met[w] = met[drawn] = True
        rows = np.flatnonzero(met)
        met[rows], place[rows] = False, np.arange(len(rows))

        context, vectors = before.take(a, axis=0) + after.take(b, axis=0), words.take(rows, axis=0)
        odds = vectors @ context.T
        odds += bias[rows] - log_noise[rows]
        gradient = np.zeros_like(odds)
        cell = place[w] * len(chosen) + np.repeat(np.arange(len(chosen)), sizes)
        gradient.ravel()[cell] = times[triple] / (1 + np.exp(odds.ravel()[cell].clip(-30, 30)))
        draws = np.bincount(place[drawn]).astype(np.float32)
        false = np.flatnonzero(draws)
        gradient[false] -= np.outer(draws[false], seen[chosen]) / (1 + np.exp(-odds[false].clip(-30, 30)))

        to_context, by_second = gradient.T @ vectors, np.argsort(b, kind="stable")
        move(before, moved[0], *summed(a, to_context))
        move(after, moved[1], *summed(b[by_second], to_context[by_second]))
        move(words, moved[2], rows, gradient @ context)
        move(bias, moved[3], rows, gradient.sum(axis=1, keepdims=True))
    state[:] = np.concatenate(parts, axis=1)


def normalised(state: np.ndarray) -> LogBilinear:
    """The model of trained parameters; the normalisers of all contexts are one matrix product."""
    state = state.astype(np.float64)
    vectors = state[:, 2 * WIDTH:3 * WIDTH]
    first, second = state[:, :WIDTH] @ vectors.T, state[:, WIDTH:2 * WIDTH] @ vectors.T + state[:, 3 * WIDTH]
    top, next_top = first.max(axis=1, keepdims=True), second.max(axis=1, keepdims=True)
    normaliser = np.log(np.exp(first - top) @ np.exp(second - next_top).T) + top + next_top.T
    return LogBilinear(*((x / math.log(10)).astype(np.float32) for x in (first, second, normaliser)))


def triples_of(documents: list[np.ndarray]) -> np.ndarray:
    """Each token of some documents below the two before it; ends stand before a first token."""
    ids = np.concatenate([[1, 1], *documents], dtype=np.uint16, casting="unsafe")
    triples = np.stack([ids[:-2], ids[1:-1], ids[2:]])
    begin = np.cumsum([0, *map(len, documents[:-1])])
    triples[:2, begin] = 1
    triples[0, (begin + 1).clip(max=triples.shape[1] - 1)] = 1
    return triples


def train(documents: list[np.ndarray], size: int) -> LogBilinear:
    """Fit a log-bilinear model of `size` symbols on documents in memory."""
    triples, rng = triples_of(documents), np.random.default_rng(5)
    share = np.bincount(triples[2], minlength=size) + 1.0
    share /= share.sum()
    state = untrained(share)
    for _ in range(PASSES):
        learn(state, triples, share, rng)
    return normalised(state)


def train_on_all(ids: DataFrame, share: np.ndarray) -> LogBilinear:
    """Fit a log-bilinear model on every row of `ids` (text: a document's symbols as 16-bit numbers).

    In each pass every partition learns from all its documents, starting from the
    same parameters; their mean, weighted by tokens, starts the next pass.
    """
    context, state, block = ids.sparkSession.sparkContext, untrained(share), 64
    columns = "block int, among int, n long, state binary"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        n, states = rows["n"].sum(), (np.frombuffer(x, np.float32).astype(np.float64) for x in rows["state"])
        total = sum(k * x for k, x in zip(rows["n"], states))
        return pd.DataFrame({"block": rows["block"].iloc[:1], "among": [0], "n": [n], "state": [(total / n).astype(np.float32).tobytes()]})

    for turn in range(PASSES):
        shared = context.broadcast(state)

        def improve(batches, shared=shared, turn=turn):
            own, n, rng = shared.value.copy(), 0, np.random.default_rng(turn)
            among = TaskContext.get().partitionId() // AVERAGED
            for rows in steps(batches, size=8 << 20):
                triples = triples_of([np.frombuffer(x, np.uint16) for x in rows["text"]])
                learn(own, triples, share, rng)
                n += triples.shape[1]
            if n:
                parts = [own[at:at + block].tobytes() for at in range(0, len(own), block)]
                yield pa.RecordBatch.from_pydict({"block": list(range(len(parts))), "among": [among] * len(parts), "n": [n] * len(parts),
                                                  "state": parts}, schema=schema)

        means = ids.mapInArrow(improve, columns).groupBy("block", "among").applyInPandas(mean, columns)
        if ids.rdd.getNumPartitions() > AVERAGED:
            means = means.groupBy("block").applyInPandas(mean, columns)
        for r in means.collect():
            part = np.frombuffer(r["state"], np.float32).reshape(-1, state.shape[1])
            state[r["block"] * block:r["block"] * block + len(part)] = part
    return normalised(state)


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in `texts`."""
    def count(rows):
        words, which, _ = told(rows["text"])
        return {"word": words, "n": np.bincount(which)}

    return (map_texts(texts, count, "word binary, n long", step=16 << 20)
            .groupBy("word").agg(F.sum("n").alias("n")))


def score_language(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Log10-probabilities of all documents, learned from those outside one fold.

    Tokens are the words of a text with A-Z lower-cased, and one end; a null or
    empty text is one end. Returns doc_id, held_out, n_tokens, n_known (tokens that occur
    in training texts), train_tokens, base_score (the smoothed unigram model) and score
    (the log-bilinear model, trained on all these texts; a class of words shares its
    probability out by their smoothed frequency). One row for each row of `docs`, whatever
    their ids; rows without doc_id belong to the training texts.

    Every text is cut into words once to count them and once to number them; training and
    scoring read the numbers. The FREQUENT most frequent words are looked up where the text
    is; only the rest is joined with the counts of the whole corpus.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    learned = F.coalesce(crc_bucket("doc_id", folds) != held_out, F.lit(True))
    counts = checkpointed(count_tokens(texts.where(learned)))
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    spark = docs.sparkSession
    # Counts in steps of 9 %: a few hundred rows say from which count on the words fit in memory.
    grades = counts.where("n > 1").groupBy(F.floor(F.log2("n") * 8).alias("grade")).agg(F.min("n").alias("n"), F.count("*").alias("kinds"))
    least, kinds = 1 << 62, 0
    for r in sorted(grades.collect(), key=lambda r: -r["n"]):
        kinds += r["kinds"]
        if kinds <= FREQUENT:
            least = r["n"]
    held = counts.where((F.col("n") >= least) | (F.col("word") == END)).toArrow()
    frequent = dict(zip(held["word"].to_pylist(), held["n"].to_pylist()))
    frequent.setdefault(END, 0)
    top = [END, *sorted((w for w in frequent if w != END), key=lambda w: (-frequent[w], w))[:WORDS - 1]]
    number = {w: i + 1 for i, w in enumerate(top)}

    # Tokens and kinds of the words outside `top`, by their last two bytes: at most 65,792 rows.
    endings = {bytes(r["ending"]): [r["n"], r["kinds"]] for r in counts.groupBy(F.substring("word", -2, 2).alias("ending"))
               .agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    for w in top:
        if frequent[w]:
            endings[w[-2:]][0] -= frequent[w]
            endings[w[-2:]][1] -= 1
    common = sorted((e for e in endings if endings[e][0]), key=lambda e: (-endings[e][0], e))
    classes = {e: len(top) + 1 + i for i, e in enumerate(common[:CLASSES])}
    rest = [sum(endings[e][i] for e in common[CLASSES:]) for i in (0, 1)]
    sizes = [rest, *([frequent[w], 0] for w in top), *(endings[e] for e in classes)]
    share = np.array([n + 1.0 for n, _ in sizes])
    in_class = np.array([0.0 if 0 < i <= len(top) else math.log10(n + kinds + 1) for i, (n, kinds) in enumerate(sizes)])

    # For each frequent word its symbol and its count, found by one look into `place`.
    place = {w: i for i, w in enumerate(frequent)}
    symbol = np.array([number.get(w) or classes.get(w[-2:], 0) for w in place], np.uint16)
    known = spark.sparkContext.broadcast((place, symbol, np.array(list(frequent.values()), np.int64)))
    of_all = math.log10(whole["n"] + whole["v"] + 1)

    def number_words(rows):
        place, symbol, count = known.value
        words, which, length = told(rows["text"])
        at = np.array([place.get(w, -1) for w in words])
        ids, n, others = symbol[at], count[at], np.flatnonzero(at < 0)
        ids[others], n[others] = [classes.get(words[i][-2:], 0) for i in others.tolist()], 0
        gain = np.log10(n + 1.0)
        # A word with a symbol of its own has no share of a class.
        in_symbol = np.where((ids > 0) & (ids <= len(top)), 0, gain) - in_class[ids]
        ends = np.cumsum(length)
        begin = ends - length
        # Words to be looked up in the counts of the corpus, once for each text.
        rare = np.flatnonzero(at[which] < 0)
        rare, times = np.unique(np.searchsorted(ends, rare, side="right") * len(words) + which[rare], return_counts=True)
        pairs = pa.StructArray.from_arrays([pa.array([words[i] for i in (rare % len(words)).tolist()], pa.binary()), pa.array(times)],
                                           ["word", "times"])
        limits = np.searchsorted(rare, np.arange(len(length) + 1) * len(words)).astype(np.int32)
        numbers = ids[which]
        return {"row": rows["row"], "doc_id": rows["doc_id"], "text": [numbers[i:j].tobytes() for i, j in zip(begin, ends)],
                "n_tokens": length, "n_known": np.add.reduceat((n > 0).astype(np.int64)[which], begin),
                "base": np.add.reduceat(gain[which], begin) - length * of_all, "score": np.add.reduceat(in_symbol[which], begin),
                "rare": pa.ListArray.from_arrays(limits, pairs)}

    sums = "row long, doc_id long, n_tokens long, n_known long, base double, score double"
    numbered = checkpointed(map_texts(texts.withColumn("row", F.monotonically_increasing_id()), number_words,
                                      f"{sums}, text binary, rare array<struct<word: binary, times: long>>"))
    model = train_on_all(numbered.where(learned).select("text"), share / share.sum())
    shared = spark.sparkContext.broadcast((model.first, model.second, model.normaliser))

    def score(rows):
        documents = [np.frombuffer(x, np.uint16) for x in rows.pop("text")]
        begin = np.cumsum([0, *map(len, documents[:-1])])
        chance = LogBilinear(*shared.value).score(triples_of(documents)).astype(np.float64)
        return rows | {"score": np.add.reduceat(chance, begin) + rows["score"]}

    rare = (numbered.select("row", F.inline("rare")).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain")))
    gain = F.coalesce("gain", F.lit(0.0))
    # Both sides grow with the corpus, so neither is sent to every task.
    return map_texts(numbered.drop("rare"), score, sums).join(rare.hint("merge"), "row", "left").select(
        "doc_id", (~learned).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("times", F.lit(0))).alias("n_known"),
        F.lit(whole["n"]).cast("long").alias("train_tokens"), (F.col("base") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))
