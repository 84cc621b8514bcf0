import random

import pytest

from tallyspark.llm import conversation_trie as trie_module
from tallyspark.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_trie(conversations):
    """Every prefix of every conversation, one at a time."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}

    def below(p):
        return [p, *(x for q in children[p] for x in below(q))]

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]),
             sum(not children[q] for q in below(p)), sum((len(members[q]) - 1) * len(q[-1][1].encode().split()) for q in below(p) if q))
            for p, m in members.items()}


def made_up_conversations(seed):
    """Made-up chats: shared openings, copies, empty turns, one long chat and some without turns."""
    rng = random.Random(seed)
    said = [("user", "hi there"), ("user", "hi"), ("assistant", "hello  again\n"), ("assistant", ""), ("", "a b c\x1cd")]
    found = {i: [rng.choice(said[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 6))] for i in range(0, 300, 3)}
    found[1000] = [rng.choice(said) for _ in range(150)]
    found[7] = found[1000][:90]
    found |= {k: found[9] for k in range(2000, 2040)}
    return found | {5: [], 3000: []}


def frames(spark, conversations):
    rows = [(i, None if k == 0 else k * 5 - 9, r or None, t or None, "x", 1) for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in conversations], "conv_id long")


@pytest.mark.parametrize("local", [20_000, 60])
def test_trie_matches_all_prefixes(spark, monkeypatch, local):
    monkeypatch.setattr(trie_module, "LOCAL_TURNS", local)
    monkeypatch.setattr(trie_module, "BLOCK_TURNS", local)
    conversations = made_up_conversations(6)
    nodes, ends = conversation_trie(*frames(spark, conversations))
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    last = {r.conv_id: (r.node_conv_id, r.depth) for r in ends.collect()}
    assert last == {i: (min(j for j, other in conversations.items() if other[:len(turns)] == turns), len(turns))
                    for i, turns in conversations.items()}


def test_missing_values_and_no_rows(spark):
    odd = spark.createDataFrame([(None, 1, "user", "lost", None, None), (1, None, None, None, None, None),
                                 (1, None, None, None, None, None), (2, 4, "", "", None, None)], SCHEMA)
    nodes, ends = conversation_trie(odd)
    assert {tuple(r) for r in nodes.collect()} == plain_trie({1: [("", "")] * 2, 2: [("", "")]})
    nodes, ends = conversation_trie(odd.limit(0))
    assert nodes.collect() == [] and ends.collect() == []
