"""Quality rules: fixed limits, and robust multivariate outliers of text statistics, all in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpointed

SPACES = " \t\n\x0b\f\r"
#: Rows from which a language and source has an estimate of its own.
LEAST_ROWS = 200
#: Part of a group that its central estimate rests on, and the rounds that settle it.
CORE, ROUNDS = 0.75, 4
#: The covariance of the central 75 % of normal data in five dimensions is too small by this factor:
#: 0.75 / P(chi-square with 7 degrees of freedom < its 75 % quantile with 5).
CONSISTENCY = 1.412
#: Squared Mahalanobis distance from which a document is an outlier: one in a thousand lies beyond it
#: by chance (chi-square, one degree of freedom for each of the five statistics).
LIMIT = 20.515
#: Transformed statistics, with the smallest standard deviation that each is given.
STATISTICS = {
    "length": ("log1p(n_words)", 0.5),
    "word_length": ("log1p(word_chars / greatest(n_words, 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "dup_lines": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.2),
    "repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.2),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of its text.

    Words are runs of anything but ASCII white space. n_repeat_words counts the words
    inside three-word windows that occur twice or more. Null and empty texts count 0.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "_lines": lines,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")})
    counted = words.withColumns({
        "n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda word, i: F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                                     i.alias("at"))))})
    repeated = counted.withColumn("_at", F.sort_array(F.transform(
        F.filter("_windows", lambda x, i: F.coalesce(x["h"] == F.get("_windows", i - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get("_windows", i + 1)["h"], F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate(F.transform("_at", lambda at, i: F.least(F.coalesce(F.get("_at", i + 1) - at, F.lit(3)), F.lit(3))),
                          F.lit(0), lambda total, n: total + n)
    return (repeated.withColumn("n_repeat_words", covered.cast("long"))
            .drop("_words", "_lines", "_windows", "_at"))


def moments(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """By group: the mean of each statistic and the Cholesky factor of their covariance."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = rows.groupBy("pool").agg(
        *(F.avg(n).alias(f"m{i}") for i, n in enumerate(names)),
        *((CONSISTENCY * F.covar_pop(names[i], names[j])).alias(f"c{i}{j}") for i, j in pairs))
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") + (floors[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2))) if i == j
                                 else rest / F.col(f"l{j}{j}"))
    return found.select("pool", *(f"m{i}" for i in range(len(names))), *(f"l{i}{j}" for i, j in pairs))


def distance(names: list[str]) -> Column:
    """The squared Mahalanobis distance of a row joined with its group's moments."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for k, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{k}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def outlier_distances(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """`rows` (pool and statistics) with `distance` from the core of their group.

    A minimum-covariance-determinant estimate: start with the rows nearest to the
    medians, then let the CORE part nearest to the current centre, by Mahalanobis
    distance, define the next one. Each round narrows the covariance's determinant.
    """
    middle = rows.groupBy("pool").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m{i}") for i, n in enumerate(names)))
    near = rows.join(middle, "pool").withColumn(
        "distance", sum(((F.col(n) - F.col(f"m{i}")) / floors[i]) ** 2 for i, n in enumerate(names)))
    for _ in range(ROUNDS):
        edge = near.groupBy("pool").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = near.join(edge, "pool").where("distance <= edge").select("pool", *names)
        centre = checkpointed(moments(core, names, floors))
        near = rows.join(centre, "pool").withColumn("distance", distance(names))
    return near.select(*rows.columns, "distance")


def judge_quality(docs: DataFrame) -> DataFrame:
    """The text statistics of each document, and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 50 words, or more than half of them in repeated
    windows), distance (squared, from the core of its language and source; null where
    base_failed) and kept. Sources with fewer than LEAST_ROWS documents are judged with
    the others of their language; where these are still fewer, with those of all such languages.
    Null languages and sources are groups like any other. One row for each row.
    """
    names, floors = list(STATISTICS), [floor for _, floor in STATISTICS.values()]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    stats = checkpointed(stats.withColumns({n: F.expr(x) for n, (x, _) in STATISTICS.items()})
                         .withColumn("base_failed", failed))
    sizes = (stats.where("not base_failed").groupBy("lang", "source").count()
             .withColumn("own", F.col("count") >= LEAST_ROWS))
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("null"))
    source = F.when(F.col("own"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))).otherwise("rest")
    pools = sizes.withColumn("pool", F.to_json(F.array(lang, source)))
    large = pools.groupBy("pool").agg((F.sum("count") >= LEAST_ROWS).alias("large"))
    pools = pools.join(large, "pool").select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                             F.when(F.col("large"), F.col("pool")).otherwise("rest").alias("pool"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    placed = checkpointed(stats.join(pools, same & ~F.col("base_failed"), "left").drop("_lang", "_source"))
    judged = outlier_distances(placed.where("pool is not null"), names, floors)
    every = judged.unionByName(placed.where("pool is null").withColumn("distance", F.lit(None).cast("double")))
    return every.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).alias("kept"))
