"""The conversation prefix tree against a tree built from whole rebuilt conversations. All turns are made up."""

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from metropulse.llm import conversation_trie as trie
from metropulse.llm.conversation_trie import conversation_trie
from metropulse.llm.queries import shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, depth int, n string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, heads):
    """Rebuild every conversation and count its prefixes one by one."""
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            turns[conv].append((role or "", text or ""))
    rebuilt = {c: turns.get(base, [])[:h] + turns[c][h:] for c, base, h in heads}
    members = collections.defaultdict(list)
    for conv, whole in sorted(rebuilt.items()):
        for depth in range(len(whole) + 1):
            members[tuple(whole[:depth])].append(conv)
    result = []
    for node, convs in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        children = lambda of: [other for other in members if len(other) == len(of) + 1 and other[:len(of)] == of]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in subtree if o)
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        result.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children(node)),
            sum(not children(other) for other in subtree), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(result, key=str)


def made_up(seed):
    rng = random.Random(seed)
    rows = [
        (conv, rng.choice([None, i]) if i == 0 else i, rng.choice(["user", "user", None]), rng.choice(["hello there", "a b  c\n", "", None]), 1, "x")
        for conv in range(0, 130, 3) for i in range(rng.randint(1, 5))
    ]
    return rows + [(None, 1, "user", "nobody", 1, "x")]


def rule(conv):
    return conv, conv - conv % 20, zlib.crc32(str(conv).encode()) % 4


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_tree_of_whole_conversations(spark, seed, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_BLOCK", 7)
    rows = made_up(seed)
    heads = [rule(conv) for conv in sorted({r[0] for r in rows if r[0] is not None})]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(heads, "conv_id long, base_id long, head_turns int"))
    assert sorted((tuple(r) for r in got.select(*COLUMNS).collect()), key=str) == expected(rows, heads)


def test_weak_fingerprints_are_noticed_and_replaced(spark, monkeypatch):
    rows = [(conv, i, "user", text, 1, "x") for conv, texts in enumerate(["ab", "ba", "aab", "b"]) for i, text in enumerate(texts)]
    heads = [(conv, conv, 0) for conv in range(4)]
    tried = []
    stored = trie.running_fingerprints
    monkeypatch.setattr(trie, "running_fingerprints", lambda table, bases: tried.append(bases) or stored(table, bases))
    # With base 1 the order of turns makes no difference, so 'ab' and 'ba' look alike.
    got = conversation_trie(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(heads, "conv_id long, base_id long, head_turns int"), [1] * 4
    )
    assert sorted((tuple(r) for r in got.select(*COLUMNS).collect()), key=str) == expected(rows, heads)
    assert tried == [[1] * 4, [3] * 4]


def test_stored_table_and_empty_table(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/conversations.parquet")
    want = expected([tuple(r) for r in rows.select("conv_id", "turn", "role", "text").collect()],
                    [rule(r[0]) for r in rows.select("conv_id").distinct().collect()])
    got = shared_openings(spark, sf0001)
    assert sorted((tuple(r) for r in got.select(*COLUMNS).collect()), key=str) == want
    rows.where(F.lit(False)).write.parquet(f"{tmp_path}/conversations.parquet")
    assert shared_openings(spark, str(tmp_path)).count() == 0
