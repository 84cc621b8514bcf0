import random

from pyspark.sql import functions as F

from tallyspark.llm.language_model import score_language


def test_word_order_is_learned_beyond_the_most_frequent_words(spark):
    rng = random.Random(9)
    # Made-up words, too many for a symbol each; one that ends in "ka" always comes before one that ends in "to".
    stems = ["".join(rng.choices("bdfglmnprs", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choice(stems) + ("ka", "to")[i % 2] for i in range(200)) for _ in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    seen = score_language(frame).where("held_out").selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    assert seen > 0.2  # log10(2) = 0.30 is what the order tells


def test_texts_are_read_once_to_count_and_once_to_number_words(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    frame = spark.createDataFrame([(i, f"some words and {i}") for i in range(50)], "doc_id long, text string")
    assert score_language(frame.withColumn("text", F.udf(counted)("text"))).count() == 50
    assert 50 < read.value <= 2 * 50
