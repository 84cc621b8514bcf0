"""The prefix trie of conversations, with totals rolled up by centroid decomposition."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpointed

#: Turns of a conversation that are put in order together.
BLOCK_TURNS = 1000
#: Turns below the top of a component that one task may finish, and nodes that a task is given, about.
LOCAL_TURNS, TASK_NODES = 20_000, 20_000


def running(rows: DataFrame, place: str, order: list[Column], values: dict[str, Column], combine: Callable,
            join: Callable) -> DataFrame:
    """`rows` with each conversation's running totals of `values`, up to and with each row.

    Rows are summed in blocks by the number `place`, and each block goes on where those
    before it end, so a very long conversation is no single task's work.
    """
    rows = rows.withColumn("block", F.floor(F.col(place) / BLOCK_TURNS))
    totals = rows.groupBy("conv_id", "block").agg(*(combine(v).alias(k) for k, v in values.items()))
    earlier = (Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("block"))
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select(F.col("conv_id").alias("of"), F.col("block").alias("at"), *(
        F.coalesce(combine(k).over(earlier), F.lit(0)).alias(f"{k}_before") for k in values))
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for k, v in values.items():
        rows = rows.withColumn(k, combine(v).over(within))
    rows = rows.join(starts, (F.col("conv_id") == F.col("of")) & F.col("block").eqNullSafe(F.col("at")))
    for k in values:
        rows = rows.withColumn(k, join(F.col(f"{k}_before"), F.col(k))).drop(f"{k}_before")
    return rows.drop("block", "of", "at")


def number_turns(turns: DataFrame) -> DataFrame:
    """`turns` with `depth`, each turn's place in its conversation from 1, by turn number (null first), role and text."""
    order = [F.asc_nulls_first(c) for c in ("turn", "role", "text")]
    return running(turns, "turn", order, {"depth": F.lit(1)}, F.sum, lambda a, b: a + b)


def paths_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each node on the way of each conversation, from the root (depth 0) on.

    A node is named by the smallest conversation that passes it, and its depth. Columns:
    conv_id, depth, length (turns of the conversation), node, up (the node before),
    n_convs, words (of the node's turn) and weight (turns that all its conversations have from here on).
    """
    text = F.coalesce("text", F.lit(""))
    same = [F.coalesce("role", F.lit("")), text]
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), *same).alias("role"), F.xxhash64(F.lit(2), *same).alias("text"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    # A prefix is known by the exclusive or of its turns' hashes, each mixed with its place: 128 bits in all.
    keys = {k: F.xxhash64("depth", c) for k, c in (("key", "role"), ("check", "text"))}
    told = running(number_turns(told), "depth", [F.col("depth")], keys, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    told = checkpointed(told.select("conv_id", "depth", "key", "check", "words"))
    everyone = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), *(F.lit(0).cast("long").alias(c) for c in ("depth", "key", "check", "words"))).distinct()
    steps = told.unionByName(everyone)
    lengths = checkpointed(steps.groupBy("conv_id").agg(F.max("depth").alias("length")))
    steps = checkpointed(steps.join(lengths, "conv_id"))
    nodes = checkpointed(steps.groupBy("depth", "key", "check").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("most"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")))
    passed = checkpointed(steps.join(nodes, ["depth", "key", "check"]).select(
        "conv_id", "depth", "length", "node", "n_convs", F.col("most").alias("words"), "weight"))
    before = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("up"))
    return checkpointed(passed.join(before, ["conv_id", "depth"], "left"))


def split_at_centroids(tree: DataFrame, paths: DataFrame) -> DataFrame | None:
    """Take the centroid out of every component with more than LOCAL_TURNS turns; None if there is no such component.

    What the component has from the centroid down is added to all nodes from there up to its top. The
    centroid's children become the tops of components of their own.
    """
    component = ["top", "top_depth"]
    large = tree.groupBy(*component).agg(F.max("weight").alias("total")).where(F.col("total") > LOCAL_TURNS)
    # The nodes with half of the turns or more stand on one path; the lowest is the centroid.
    lowest = (tree.join(large, component).where("2 * weight >= total").groupBy(*component)
              .agg(F.min(F.struct("weight", "node", "depth")).alias("c")))
    centroids = checkpointed(lowest.select(*component, F.col("c.node").alias("centre"), F.col("c.depth").alias("centre_depth"),
                                           F.col("c.weight").alias("taken")))
    if centroids.isEmpty():
        return None
    # A node lies below the centroid if its path leads through one of the centroid's children.
    through = paths.select(F.col("conv_id").alias("node"), (F.col("depth") - 1).alias("centre_depth"),
                           F.col("node").alias("child"), F.col("up").alias("centre"))
    marked = checkpointed(tree.join(centroids, component, "left")
                          .join(through, ["node", "centre_depth", "centre"], "left")
                          .withColumn("child", F.when(F.col("depth") > F.col("centre_depth"), F.col("child")))
                          .withColumn("is_centre", F.coalesce((F.col("node") == F.col("centre"))
                                                              & (F.col("depth") == F.col("centre_depth")), F.lit(False))))
    gains = marked.where("is_centre or child is not null").groupBy(*component).agg(
        F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    upwards = (centroids.join(gains, component)
               .join(paths.select(F.col("conv_id").alias("centre"), F.col("depth").alias("at"), F.col("node").alias("on_path")), "centre")
               .where("at between top_depth and centre_depth")
               .select(F.col("on_path").alias("node"), F.col("at").alias("depth"), "more_leaves", "more_saved"))
    below = F.col("child").isNotNull()
    added = marked.join(upwards, ["node", "depth"], "left")
    return checkpointed(added.select(
        "node", "depth", "up", "leaf", "saved",
        F.when(F.col("more_leaves").isNotNull(), F.col("weight") - F.col("taken")).otherwise(F.col("weight")).alias("weight"),
        F.when(below, F.col("child")).when(~F.col("is_centre"), F.col("top")).alias("top"),
        F.when(below, F.col("centre_depth") + 1).when(~F.col("is_centre"), F.col("top_depth")).alias("top_depth"),
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")))


def finish_components(rows: pd.DataFrame) -> pd.DataFrame:
    """Go on splitting whole components at their centroids until every node is taken out."""
    names = list(zip(rows["node"].tolist(), rows["depth"].tolist()))
    place = {name: i for i, name in enumerate(names)}
    tops = [place[top] for top in set(zip(rows["top"].tolist(), rows["top_depth"].tolist()))]
    weight, leaf, saved, leaves, tokens = (rows[c].tolist() for c in ("weight", "leaf", "saved", "n_leaves", "saved_tokens"))
    up, children = [-1] * len(names), [set() for _ in names]
    for i, (before, (_, depth)) in enumerate(zip(rows["up"].tolist(), names)):
        up[i] = place.get((before, depth - 1), -1)
    for top in tops:
        up[top] = -1
    for i, above in enumerate(up):
        if above >= 0:
            children[above].add(i)
    while tops:
        top = centre = tops.pop()
        half = weight[top] / 2
        while (heavy := next((x for x in children[centre] if weight[x] >= half), None)) is not None:
            centre = heavy
        below = [centre]
        for v in below:
            below.extend(children[v])
        more_leaves, more_saved, above = sum(leaf[v] for v in below), sum(saved[v] for v in below), centre
        while above >= 0:
            leaves[above] += more_leaves
            tokens[above] += more_saved
            if above != centre:
                weight[above] -= weight[centre]
            above = up[above]
        if centre != top:
            children[up[centre]].remove(centre)
            tops.append(top)
        for child in children[centre]:
            up[child] = -1
            tops.append(child)
    return rows[["node", "depth"]].assign(n_leaves=leaves, saved_tokens=tokens)


def roll_up(tree: DataFrame, paths: DataFrame) -> DataFrame:
    """(node, depth, n_leaves, saved_tokens): the sums of leaf and saved over every subtree.

    Each component of the tree is split at its centroid, which leaves no part with more than half of its
    turns, so the depth of the longest conversation doesn't matter. Large
    components are split by joins; once they are small, one task finishes each.
    """
    root, none = tree.where("depth = 0").first(), F.lit(0).cast("long")
    rest = tree.select("node", "depth", "up", "leaf", "saved", "weight", F.lit(root and root["node"]).cast("long").alias("top"),
                       none.alias("top_depth"), none.alias("n_leaves"), none.alias("saved_tokens"))
    taken = []
    while (after := split_at_centroids(rest, paths)) is not None:
        taken.append(after.where("top is null"))
        rest = after.where("top is not null")
    tasks = rest.count() // TASK_NODES + 1
    result = (rest.groupBy(F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks)))
              .applyInPandas(finish_components, "node long, depth long, n_leaves long, saved_tokens long"))
    for part in taken:
        result = result.unionByName(part.select(*result.columns))
    return result


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' turns, and where in it each conversation ends.

    `turns` has conv_id, turn, role and text. Turns are taken by turn number, null first, equal
    numbers in an order that depends on role and text alone; a null role or text is empty. Every
    distinct sequence of first turns is a node, the empty one (depth 0) the root. `conversations` (conv_id)
    adds those that have no turn. Rows without conv_id take no part; repeated rows are turns of their own.

    The first table has conv_id (the smallest conversation that passes the node), depth,
    parent_conv_id, n_convs (conversations that pass it), n_children, n_leaves (nodes without
    children in its subtree) and saved_tokens: words that its subtree saves when
    every node's turn is processed once, not once for each conversation. The second has a row for
    each conversation: conv_id, node_conv_id and depth of its last node. Without conversations both are empty.
    """
    ids = turns.select("conv_id")
    paths = paths_of(turns, ids if conversations is None else ids.union(conversations.select("conv_id")))
    nodes = paths.where("conv_id = node")
    children = checkpointed(nodes.where("depth > 0").groupBy(F.col("up").alias("node"), (F.col("depth") - 1).alias("depth"))
                            .agg(F.count("*").alias("n_children")))
    tree = checkpointed(nodes.join(children, ["node", "depth"], "left").select(
        "node", "depth", "up", "weight", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    totals = roll_up(tree, paths)
    trie = tree.drop("leaf", "saved").join(totals, ["node", "depth"]).select(
        F.col("node").alias("conv_id"), "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie, paths.where("depth = length").select("conv_id", F.col("node").alias("node_conv_id"), "depth")
