"""Loading rows under unique keys, the way a store with unique indexes does.

Incoming rows are judged in a fixed order. A row is accepted when none of
its key values equals an existing row's or an earlier accepted row's;
rejected rows block nothing. Keys compare byte for byte and null equals null.

That rule is sequential, but its answer is the lexicographically first
maximal independent set of the "shares a key" graph, which is computed in
rounds without any ordering pass over the whole input:

1. rows whose key is already held by an existing row are rejected;
2. each round, an undecided row that comes first among the undecided rows
   sharing each of its keys is accepted (nothing undecided before it can
   block it), and every undecided row sharing a key with a row accepted this
   round is rejected (it comes later);
3. repeat until no row is undecided. The earliest undecided row always wins,
   so every round makes progress; rounds are few because chains of rows
   linked through shared keys are short.

Each round is grouped minima and key joins. Partial aggregation absorbs hot
keys (a null email shared by many rows) in the minima, and adaptive execution
splits their partitions in the joins back to the per-key tables.
Each round is checkpointed to the shared folder, so lineage stays short and
a lost executor never replays earlier rounds.
Exact repeated rows are collapsed first and expanded at the end: at most one
copy can be accepted and the others are rejected on the first key.

A rejected row's reason is `<key>_taken` for the first key, in declared
order, whose value an existing row or an earlier accepted row holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed, require_shared_folder


def _left_join(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """rows LEFT JOIN per_key ON rows[key] <=> per_key[key]; adaptive execution splits hot keys."""
    right = per_key.withColumnRenamed(key, "_join_key")
    return rows.join(right, rows[key].eqNullSafe(right["_join_key"]), "left").drop("_join_key")


def _hits(rows: DataFrame, holders: DataFrame, key: str, flag: str) -> DataFrame:
    """rows plus boolean `flag`: whether rows[key] equals (null-safe) some holders[key]."""
    wanted = rows.select(F.col(key).alias("_wanted")).distinct()
    marks = (holders.select(key).join(wanted, holders[key].eqNullSafe(wanted["_wanted"]), "left_semi")
             .distinct().withColumn(flag, F.lit(True)))
    return _left_join(rows, marks, key).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _any(cols: list[str]):
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c)
    return expr


def enforce_unique(incoming: DataFrame, keys: list[str], order_by: list[str],
                   existing: DataFrame | None = None) -> DataFrame:
    """Every incoming row (copies included) with `accepted` and, when rejected, `reason`.

    `order_by` lists the columns that order the incoming rows (nulls first);
    rows equal in all of them and in every column are copies. The session
    needs a checkpoint folder (spark.checkpoint.dir): each round is
    checkpointed there.
    """
    require_shared_folder(incoming.sparkSession)
    columns = incoming.columns
    ordering = list(order_by) + [c for c in columns if c not in order_by]
    pos = F.struct(*[F.col(c) for c in ordering])
    distinct_rows = (incoming.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
                     .withColumn("_pos", pos))

    held = [f"_held_{i}" for i in range(len(keys))]
    distinct_rows = checkpointed(distinct_rows)
    flagged = distinct_rows
    for key, flag in zip(keys, held):
        if existing is not None:
            flagged = _hits(flagged, existing, key, flag)
        else:
            flagged = flagged.withColumn(flag, F.lit(False))
    flagged = checkpointed(flagged)
    blocked = _any(held)
    decided = [flagged.where(blocked).withColumn("_accepted", F.lit(False))]
    undecided = flagged.where(~blocked)

    firsts = [f"_first_{i}" for i in range(len(keys))]
    while not undecided.isEmpty():
        ranked = undecided
        wins = F.lit(True)
        for key, first in zip(keys, firsts):
            lowest = undecided.groupBy(key).agg(F.min("_pos").alias(first))
            ranked = _left_join(ranked, lowest, key)
            wins = wins & (F.col("_pos") == F.col(first))
        ranked = checkpointed(ranked.withColumn("_wins", wins).drop(*firsts))
        winners = ranked.where("_wins").drop("_wins")
        others = ranked.where(~F.col("_wins")).drop("_wins")
        lost = [f"_lost_{i}" for i in range(len(keys))]
        for key, flag in zip(keys, lost):
            taken_now = winners.select(key).withColumn(flag, F.lit(True))
            others = (_left_join(others, taken_now, key)
                      .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
        others = checkpointed(others.withColumn("_lost", _any(lost)).drop(*lost))
        decided.append(winners.withColumn("_accepted", F.lit(True)))
        decided.append(others.where("_lost").drop("_lost").withColumn("_accepted", F.lit(False)))
        undecided = others.where(~F.col("_lost")).drop("_lost")

    judged = decided[0]
    for part in decided[1:]:
        judged = judged.unionByName(part)

    # A key is taken when an existing row holds it or an accepted row that
    # comes earlier does (accepted rows hold distinct values of every key).
    taken = []
    for i, (key, flag) in enumerate(zip(keys, held)):
        owners = judged.where("_accepted").select(key, F.col("_pos").alias(f"_own_pos{i}"))
        judged = _left_join(judged, owners, key)
        taken.append(F.col(flag) | (F.col(f"_own_pos{i}").isNotNull()
                                    & (F.col(f"_own_pos{i}") < F.col("_pos"))))
    reason = F.lit(None).cast("string")
    for key, is_taken in reversed(list(zip(keys, taken))):
        reason = F.when(is_taken, F.lit(f"{key}_taken")).otherwise(reason)
    reasoned = judged.withColumn("_reason", F.when(~F.col("_accepted"), reason))

    copies = reasoned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    first_copy = F.col("_copy") == 1
    return copies.select(
        *columns,
        (F.col("_accepted") & first_copy).alias("accepted"),
        F.when(F.col("_accepted") & first_copy, F.lit(None).cast("string"))
        .when(F.col("_accepted"), F.lit(f"{keys[0]}_taken"))
        .otherwise(F.col("_reason")).alias("reason"))
