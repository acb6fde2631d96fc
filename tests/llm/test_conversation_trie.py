"""Prefix trees of conversations, against building every conversation and walking the tree.

All turns are made up for these tests.
"""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from trigram_lm.llm import conversation_trie as ct

FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")


def tree(turns, heads):
    """One row of ``FIELDS`` and the ids that end there, per distinct prefix."""
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [(r, t) for *_, r, t in sorted(rows)] for c, rows in stored.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in sorted(stored.items()):
        base, head = heads.get(conv, (None, 0))
        whole = tuple(stored.get(base, [])[:head] + own[head:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
        ends[whole].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], tuple(ends[n])) for n, m in members.items()
    )


def conversations():
    source = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(source.choice([1, 2, 5, 12])):
            rows.append((conv, turn, source.choice(["user", "assistant"]), source.choice(["a", "b", "éé", "", None])))
    rows += [(70, None, None, "first"), (70, 0, "user", "second"), (70, 3, "user", "third"), (71, 1, "us", "era"), (72, 1, "user", "a")]
    rows += [(c, t, "user", f"turn {t}") for c in (80, 81) for t in range(40)]  # spans several blocks
    return rows


def found(trie):
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r.depth, r.f1, r.f2].append(r.conv_id)
    return sorted((*(r[f] for f in FIELDS), tuple(sorted(ends[r.depth, r.f1, r.f2]))) for r in trie.nodes.collect())


def frames(spark, rows, heads):
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    return turns, spark.createDataFrame([(c, *h) for c, h in heads.items()], "conv_id long, base_id long, head long")


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 10007])
def test_equals_built_conversations(spark, monkeypatch, prime):
    # With a small prime some fingerprints collide, and other bases must be found.
    monkeypatch.setattr(ct, "PRIME", prime)
    monkeypatch.setattr(ct, "BLOCK", 16)
    rows = conversations()
    heads = {c: (c - c % 5, c % 9) for c in range(60)} | {70: (1000, 2), 71: (72, 1), 81: (80, 30)}
    turns, shared = frames(spark, [*rows, (None, 1, "user", "lost")], heads)
    assert found(ct.build_trie(turns, shared)) == tree(rows, heads)


def test_no_rows_and_no_heads(spark):
    turns, heads = frames(spark, [(3, 0, "user", "hi"), (5, 0, "user", "hi")], {1: (1, 1)})
    assert ct.build_trie(turns.limit(0), heads).nodes.count() == 0
    assert found(ct.build_trie(turns, heads.limit(0))) == [(3, 0, None, 2, 1, 1, 2, ()), (3, 1, 3, 2, 0, 1, 2, (3, 5))]


def test_conversations_table(spark, tmp_path):
    rows = conversations()
    frames(spark, rows, {1: (1, 1)})[0].write.parquet(f"{tmp_path}/conversations.parquet")
    heads = {c: (c - c % 5, zlib.crc32(str(c).encode()) % 9) for c, *_ in rows}
    expected = [(*r[:-1], hashlib.sha256(",".join(map(str, r[-1])).encode()).hexdigest()) for r in tree(rows, heads)]
    assert sorted(map(tuple, ct.index_conversations(spark, str(tmp_path)).collect())) == sorted(expected)


def test_digest_over_many_pieces(spark):
    ends = spark.range(30_000).selectExpr("0L as depth", "0L as f1", "0L as f2", "id * 3 as conv_id")
    ends = ends.union(spark.createDataFrame([(1, 5, 5, 9)], ends.schema))
    found = {r.depth: r.ends_sha256 for r in ct.digest_ends(ends).collect()}
    assert found == {0: hashlib.sha256(",".join(str(3 * i) for i in range(30_000)).encode()).hexdigest(), 1: hashlib.sha256(b"9").hexdigest()}
