"""Repeated passages against a comparison of all pairs of texts; all texts are made up."""

import random

from pyspark.sql import functions as F

from climatlas.llm.substring_dedup import remove_passages, repeated_passages
from tests.llm.test_documents import words


def test_passages_shared_by_all_pairs(spark):
    """Passages of 50 to 90 words, many with an edit, in documents that also use common phrases of 30 words."""
    draw, rows, parts = random.Random(5), [], {}
    phrases, passages = [words(30, 900 + k) for k in range(3)], [words(50 + k % 41, 1000 + k) for k in range(120)]
    for i in range(400):
        text = []
        for _ in range(draw.randint(1, 3)):
            text += words(draw.randint(5, 60), 5000 + len(rows) * 10 + len(text)) + draw.choice(phrases)
            if draw.random() < 0.5:
                k = draw.randrange(120)
                copy = passages[k].copy()
                if draw.random() < 0.5:
                    copy[draw.randrange(len(copy))] = f"edit{i}"
                parts.setdefault(k, []).append((i, tuple(copy)))
                text += copy
        rows.append((i, " ".join(text + words(9, 90_000 + i))))
    shingles = lambda w: {w[k:k + 5] for k in range(len(w) - 4)}
    expected = set()
    for uses in parts.values():
        for n, (i, copy) in enumerate(uses):
            x = shingles(copy)
            if any(j < i and len(x & (y := shingles(other))) >= 0.8 * len(x | y) for j, other in uses[:n]):
                expected.add((i, " ".join(copy)))
    texts = dict(rows)
    found = {}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.cluster_id <= r.first_doc_ids[0] < r.doc_id
        found.setdefault(r.doc_id, []).append(texts[r.doc_id][r.begin:r.begin + r.length])
    # An edit next to the end of a passage belongs to what surrounds it.
    hits = sum(any(set(copy.split()[6:-6]) - {f"edit{i}"} <= set(p.split()) for p in found.get(i, [])) for i, copy in expected)
    assert len(expected) > 100 and hits >= 0.97 * len(expected)
    assert set(found) <= {i for i, _ in expected} | {i for uses in parts.values() for i, _ in uses[1:]}


def test_documents_that_share_a_phrase_with_an_unlike_first_one(spark):
    """The first user of each phrase goes on differently, so later ones must find each other."""
    left, right = words(26, 1), words(27, 2)
    rows = [(1, " ".join(words(40, 3) + left + words(40, 4))), (2, " ".join(words(40, 5) + right + words(40, 6)))]
    rows += [(i, " ".join(words(40, 10 * i) + left + [f"edit{i}"] + right + words(40, 10 * i + 1))) for i in (3, 4, 5)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc_ids for r in found} == {4: [3], 5: [3]} and {r.cluster_id for r in found} == {3}


def test_null_repeated_and_empty_rows(spark):
    text = " ".join(words(80, 1))
    rows = [(None, text), (1, text), (2, text), (3, None), (4, ""), (5, "the " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert [(r.doc_id, r.begin, r.length, r.first_doc_ids) for r in found.collect()] == [(2, 0, len(text), [1])]
    assert remove_passages(docs, found).where(F.col("doc_id").isNotNull()).count() == 4
