"""List ranking and the conversation trie against plain Python, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

from larch.llm import list_ranking
from larch.llm.conversation_trie import prefix_trie
from larch.llm.list_ranking import list_positions

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING"


def test_positions_of_long_and_short_lists(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED", 50)
    draw = random.Random(3)
    ids = draw.sample(range(10**12), 3000)
    lists = [ids[:2500], ids[2500:2999], ids[2999:]]
    links = [(a, b) for one in lists for a, b in zip(one, one[1:] + [None])]
    draw.shuffle(links)
    got = {r.id: r.position for r in list_positions(spark.createDataFrame(links, "id BIGINT, next BIGINT")).collect()}
    assert got == {x: i for one in lists for i, x in enumerate(one)}


def trie(conversations):
    """Every node by its smallest member and depth."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[c] for c in children[node])
        listed = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                                            leaves[node], saved[node], listed)
    return out


def test_trie_equals_nested_prefixes(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED", 100)
    draw = random.Random(4)
    said = [("user", "hi"), ("user", "hé 😀"), ("assistant", "hi"), ("user", ""), ("", "hello there")]
    conversations = {i: draw.choices(said, k=draw.randrange(7)) for i in draw.sample(range(20_000), 300)}
    conversations[7] = [("user", "hi")] * 400
    conversations |= {i: [("user", "hi")] for i in range(30_000, 30_200)}
    # Turns without a number come first; an empty role or text may be null.
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "x"))
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id BIGINT")
    got = {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie(spark.createDataFrame(rows, TURNS), every).collect()}
    assert got == trie(conversations)


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_trie(turns).collect() == []
    only_root = prefix_trie(turns, spark.createDataFrame([(5,), (4,), (5,)], "conv_id BIGINT")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(4, 0, None, 2, 0, 1, 0)]
