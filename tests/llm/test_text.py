import math
import os
import zlib

import numpy as np
import plain
import sentencepiece
from tokenizers import Tokenizer

from tallyspark.llm import jobs
from tallyspark.llm.language_model import score_language, train, triples_of
from tallyspark.llm.licenses import scan_licenses
from tallyspark.llm.packing import pack_documents, sum_of_squares, token_pieces
from tallyspark.llm.pieces import decode_pieces, encode_pieces
from tallyspark.llm.quality import judge_quality
from tallyspark.llm.toxicity import DRIFT, held_out_toxicity, segments


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def test_tokens_are_the_tokenizers(docs, rows, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {}
    for r in token_pieces(docs, path, capacity=64).orderBy("doc_id", "piece").collect():
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids_of(r.ids)) <= 64
        found[r.doc_id] += ids_of(r.ids)
    assert found == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}


def test_sequences_are_gapless_and_nearly_full(docs, odd, none, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    placed = pack_documents(docs, path, capacity=256).toPandas()
    for _, s in placed.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum().tolist()[:-1]] and s["length"].sum() <= 256
    assert placed["sequence_id"].nunique() <= plain.first_fit(placed["length"].tolist(), 256)
    assert pack_documents(odd, path).count() == 5
    assert pack_documents(none, path).isEmpty()


def test_sum_of_squares_fills_sequences():
    lengths = np.random.default_rng(2).integers(1, 1000, 5000)
    sequence, offset = sum_of_squares(lengths, 1000)
    assert np.bincount(sequence, lengths).max() <= 1000
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1000


def test_pieces_are_the_models_and_come_back(docs, rows, odd, none, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path).cache()
    assert {r.doc_id: ids_of(r.ids) for r in encoded.collect()} == {r[0]: model.encode(r[1] or "") for r in rows}
    assert dict(decode_pieces(encoded, path).collect()) == {r[0]: r[1] or "" for r in rows}
    assert encode_pieces(odd, path).count() == 5 and encode_pieces(none, path).isEmpty()


def test_statistics_match_plain_counts(docs, rows, odd, none):
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
             for r in judge_quality(docs).collect()}
    assert found == {r[0]: plain.statistics(r[1]) for r in rows}
    assert judge_quality(odd).count() == 5 and judge_quality(none).isEmpty()


def test_quality_outliers_stand_apart(spark):
    import random
    rng = random.Random(4)
    # Made-up prose of one source, and a few documents full of symbols.
    clean = [(i, " ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(rng.randint(80, 300)))) for i in range(600)]
    junk = [(1000 + i, clean[i][1].replace(" ", "*** ")) for i in range(20)]
    frame = spark.createDataFrame([(i, t, "en", "a") for i, t in clean + junk], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(frame).collect()}
    assert sum(kept[i] for i, _ in clean) >= 595
    assert not any(kept[i] for i, _ in junk)


def test_a_tenth_of_symbols_is_an_outlier(spark):
    import random
    rng = random.Random(6)

    def prose(symbols):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(80, 300))]
        return " ".join(w + rng.choice("#*$%&|<>") if rng.random() < symbols else w for w in words)

    # Made-up prose of one source, and documents where one character in nine is a symbol.
    texts = [prose(0) for _ in range(600)] + [prose(0.6) for _ in range(30)]
    frame = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(frame).collect()}
    assert sum(kept[i] for i in range(600)) >= 595
    assert not any(kept[i] for i in range(600, 630))


def test_base_licences_match_plain_search(docs, rows, odd, none):
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(docs).collect()}
    assert found == {r[0]: plain.base_licenses(r[1]) for r in rows}
    assert scan_licenses(odd).count() == 5 and scan_licenses(none).isEmpty()


def test_notices_are_found_by_place_and_key_phrase(spark):
    texts = ["words before. Licensed under the Apache License, Version 2.0 (the License)",
             "licensed version apache the under license 2 0", "Licensed under the Other License, Version 2.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documents"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(frame).collect()} == {0: "apache-2.0", 1: "", 2: "", 3: "mit"}


def test_base_scores_match_plain_counts(docs, rows, odd, none):
    expected = plain.unigram([r[:2] for r in rows], lambda i: zlib.crc32(str(i).encode()) % 7 != 2)
    found = {r.doc_id: r for r in score_language(docs).collect()}
    assert found.keys() == expected.keys()
    for i, (n, known, total, base) in expected.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    assert score_language(none).isEmpty()
    assert sorted(str(r.doc_id) for r in score_language(odd).collect()) == ["1", "1", "2", "None", "None"]


def test_log_bilinear_model_is_normalised_and_uses_context():
    rng = np.random.default_rng(0)
    # Made-up tokens: each follows from the one before in nine of ten cases.
    ids = [2]
    for _ in range(20_000):
        ids.append((ids[-1] * 3 + 1) % 17 + 2 if rng.random() < 0.9 else int(rng.integers(2, 19)))
    model = train([np.array(ids)], 20)
    total = 10.0 ** (model.first[:, None, :] + model.second[None] - model.normaliser[:, :, None])
    assert np.allclose(total.sum(axis=2), 1, atol=1e-3)
    assert model.score(triples_of([np.array(ids)])).mean() > -0.6  # chance is -1.23


def test_segments_are_maximal():
    assert segments([]) == []
    (a, b, s), = segments([(3, 2.0), (5, 2.0)])
    assert (a, b) == (3, 5) and math.isclose(s, 4 - DRIFT)
    assert len(segments([(0, 1.0), (500, 1.0)])) == 2


def test_toxicity_is_right_on_held_out_labels(spark, data_root, odd, none):
    docs, labels = (jobs.read(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    seen = held_out_toxicity(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    toxic = seen["toxic"] == 1
    assert (seen["predicted"][toxic] == 1).mean() > 0.9
    assert (seen["predicted"][~toxic] == 0).mean() > 0.97
    for rows in (odd, none):
        scored = held_out_toxicity(rows, labels).collect()
        assert len(scored) == rows.count() and all(0 <= r.score <= 1 for r in scored)
