"""The trie of conversation beginnings against one built node by node; all turns are made up."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from climatlas.llm.prefix_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, key string, words int, depth string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trie(conversations):
    """``{conv_id: [(role, text), ...]}`` to the rows of ``prefix_trie``."""
    members, below = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = sorted(members[node])
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + (len(own) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.append((own[0], len(node), min(members[node[:-1]]) if node else None, len(own), len(below[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def conversations():
    """Short and long ones, many that are equal, some that begin alike, and ids in no order."""
    draw, made = random.Random(3), {}
    ids = draw.sample(range(-50, 2000), 400)
    for i, conv in enumerate(ids):
        length = draw.choice([0, 1, 2, 3, 5, 8, 9, 17]) if i else 60
        made[conv] = [(draw.choice(["user", "model"]), " ".join(draw.choices(["yes", "no"], k=draw.randint(0, 2)))) for _ in range(length)]
        if i % 3 == 0 and i:
            made[conv] = [("user", "the same question"), ("model", "the same\tanswer\n")] * 6
        elif i % 10 == 1:
            made[conv] = made[ids[0]][:draw.randint(20, 60)]
    return made


@pytest.mark.parametrize("shards", [1, 8, 40])
def test_trie_equals_a_plain_one(spark, shards):
    made = conversations()
    rows = [(c, k, role, text, "x", 1, None) for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    sequences = turn_sequences(spark.createDataFrame(rows, SCHEMA).repartition(4))
    empty = spark.createDataFrame([(c, None) for c, turns in made.items() if not turns], "conv_id long, turns array<struct<key string, words int>>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = prefix_trie(sequences.union(empty)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == trie(made)


def test_order_and_nulls(spark):
    """A null turn comes first, a null role or text is empty, and rows without a conversation are left out."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "", "a"), (2, 0, "", ""), (2, 5, None, "a"), (None, 1, "user", "z"),
            (3, 0, "", ""), (3, 1, "a", "")]
    found = prefix_trie(turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert sorted(map(tuple, found), key=str) == trie({1: [("", ""), ("", "a"), ("user", "b")], 2: [("", ""), ("", "a")], 3: [("", ""), ("a", "")]})


def test_repeated_turn_numbers_have_one_order(spark):
    rows = [(c, 1, "user", t) for c, texts in ((1, "abc"), (2, "cab"), (3, "bca")) for t in texts]
    found = prefix_trie(turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)))
    assert found.where(F.col("n_convs") == 3).count() == found.count() == 4


def test_no_conversations(spark):
    assert prefix_trie(turn_sequences(spark.createDataFrame([], SCHEMA))).collect() == []
