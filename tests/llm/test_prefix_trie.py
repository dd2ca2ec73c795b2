"""The trie of conversations against one built in memory, on turns made up for the test."""

from collections import defaultdict

from tabcluster.llm import prefix_trie
from tabcluster.operators import running


def test_trie_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK", 4)
    turns = [(c, t, "user", f"w{t % 3} x") for c in range(6) for t in range(c % 4)]
    turns += [(None, 1, None, "w1 x"), (7, None, "user", "w0 x"), (7, 2, "user", None), (8, 5, "user", "w0 x"), (8, 5, "user", "w0 x")]
    ids = [(c,) for c in {t[0] for t in turns} | {0, 4, 9}]
    schema = "conv_id long, turn long, role string, text string"
    trie = prefix_trie.build(spark.createDataFrame(turns, schema), conversations=spark.createDataFrame(ids, "conv_id long"))
    whole = defaultdict(list)
    for c, _, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        whole[c].append((role or "", text or ""))
    members = defaultdict(list)
    for (c,) in ids:
        for depth in range(len(whole[c]) + 1):
            members[tuple(whole[c][:depth])].append(c)
    smallest = lambda node: min(members[node], key=lambda c: (c is not None, c))
    expected = set()
    for node in members:
        below = [k for k in members if k[: len(node)] == node]
        leaves = [k for k in below if not any(m[:-1] == k for m in members if m)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        children = sum(1 for k in members if k and k[:-1] == node)
        parent = smallest(node[:-1]) if node else None
        expected.add((smallest(node), len(node), parent, len(members[node]), children, len(leaves), saved))
    rows = trie.nodes.drop("prefix").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(members)
    ends = defaultdict(set)
    for r in trie.ends.join(trie.nodes.select("prefix", "depth", "n_members"), "prefix").collect():
        ends[r.depth, r.n_members].add(r.conversation)
    assert set().union(*ends.values()) == {c for c, in ids}


def test_no_conversations_have_no_nodes(spark):
    trie = prefix_trie.build(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
