import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, name string, runs int, pool string"


def made_up_documents():
    """Made-up documents: copies, near copies, shared and repeated passages, odd and missing texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n):
        words = rng.choices(vocabulary, k=n)
        return " ".join(w + ("\n" if rng.random() < 0.05 else "") for w in words)

    texts = [prose(rng.randint(1, 300)) for _ in range(40)]
    passage = prose(40)
    texts += [texts[3], texts[3], texts[5] + " more", texts[7].replace(" ", "  "), texts[8].upper()]
    texts += [prose(30) + " " + passage + " " + prose(20) for _ in range(6)]
    for k in range(6):  # near copies of one text, each with some words of its own
        words = texts[10].split(" ")
        for _ in range(k):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["be " * 90, "ab " * 60 + prose(5), "be " * 90, None, "", " \n\t ", "one", "One", "x\x1cy\x85z w 日本 🎉",
              prose(12) + "\n" + "same line\n" * 5, "#*$%&|<> " * 60, prose(4000), "w" * 5000,
              "All Rights  Reserved. Licensed cc-by; under the General Public License", passage]
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), len(t or ""), "n", 1, "p")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows without an id, repeated rows, and ids shared by two texts."""
    return spark.createDataFrame(
        [(None, "a b c", None, None, None, "n", 1, "p"), (None, None, None, None, None, "n", 1, "p"),
         (1, "x " * 70, "en", "a", 3, "n", 1, "p"), (1, "x " * 70, "en", "a", 3, "n", 1, "p"),
         (2, "other", "en", "a", 3, None, None, None)], COLUMNS)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
