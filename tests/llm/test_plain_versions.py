"""Verdicts, fingerprints, cuts and scores against plain versions of their formulas; all texts are made up."""

import itertools
import math
import random
import zlib

import numpy as np
import pytest

from climatlas.llm import quality_rules
from climatlas.llm.fingerprints import _LETTERS, fingerprint, fingerprint_documents
from climatlas.llm.quality_classifier import LEAST_VARIANCE, SHRINKAGE, STATISTICS, fit
from climatlas.llm.quality_rules import measure_quality
from climatlas.llm.sharding import cut_points
from tests.llm.test_documents import by_id, words


def plain_signature(data: bytes, block: int, most: int) -> str:
    """One letter for each chunk; a chunk ends where the hash of the last seven bytes divides by ``block``."""
    out, start = "", 0
    for end in range(1, len(data) + 1):
        last = data[max(0, end - 7):end][::-1]
        rolled = sum((byte + 1) * (0x2545F491 ** (k + 1) % 2**32) for k, byte in enumerate(last))
        if len(out) < most - 1 and (rolled * 0x9E3779B1 % 2**64 >> 20) % block == 0:
            out, start = out + _LETTERS[zlib.crc32(data[start:end]) & 63], end
    return out + (_LETTERS[zlib.crc32(data[start:]) & 63] if start < len(data) else "")


def plain_likeness(a: str, b: str) -> float:
    """Best of the signatures with equal block sizes, by a table of edit distances."""
    best = 0.0
    (n, *x), (m, *y) = a.split(":"), b.split(":")
    for (i, p), (j, q) in itertools.product(enumerate(x), enumerate(y)):
        if int(n) << i != int(m) << j:
            continue
        row = list(range(len(q) + 1))
        for k, letter in enumerate(p, 1):
            above, row = row, [k]
            for at, other in enumerate(q, 1):
                row.append(above[at - 1] if letter == other else 1 + min(above[at], row[-1]))
        if p == q or any(p[k:k + 4] in q for k in range(len(p) - 3)):
            best = max(best, 1 - row[-1] / (len(p) + len(q)) if p + q else 1.0)
    return best


def test_fingerprints_by_a_plain_rolling_hash(spark):
    made = [" ".join(words(n, n)) for n in (0, 1, 5, 60, 200, 700)]
    near = made[5].split()
    near[300:302] = ["changed"]
    made += [" ".join(near), made[4], made[5] + " Ünï 日本"]
    for text in made:
        block, first, second = fingerprint(text.encode()).split(":")
        assert (first, second) == (plain_signature(text.encode(), int(block), 64), plain_signature(text.encode(), 2 * int(block), 32))
    rows = by_id(fingerprint_documents(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    for i, r in rows.items():
        half = len(made[i]) // 2
        edited = made[i][:len(made[i]) - half] + made[i - 1][:half]
        own, changed, following = (fingerprint(t.encode()) for t in (made[i], edited, made[i - 1]))
        assert r.near_edited == pytest.approx(plain_likeness(own, changed)) and r.near_next == pytest.approx(plain_likeness(own, following))
    assert rows[6].near_next > 0.9 > 0.5 > rows[4].near_next


@pytest.mark.parametrize("seed", range(4))
def test_largest_shard_is_the_smallest_possible(spark, seed):
    draw = random.Random(seed)
    sizes = [draw.randint(20, 60) for _ in range(14)]  # none exceeds a fair share
    found = cut_points(spark.createDataFrame(list(enumerate(sizes)), "atom int, size long"), 4).collect()
    shard = [r.shard for r in sorted(found)]
    assert shard == sorted(shard) and len(shard) == len(sizes) and set(shard) <= set(range(4))
    largest = max(sum(s for s, k in zip(sizes, shard) if k == own) for own in range(4))
    assert largest == min(max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, 14)))
                          for cuts in itertools.combinations(range(1, 14), 3))


def test_classifier_by_plain_densities(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, len(STATISTICS))) @ draw.normal(size=(len(STATISTICS),) * 2)
    label = (np.arange(300) % 3 == 0).astype(int)
    x[label == 1] = x[label == 1] * 0.6 + 0.5
    training = spark.createDataFrame([(int(k), *map(float, v)) for k, v in zip(label, x)], ["label", *STATISTICS])
    density = []
    for k in (0, 1):
        own = x[label == k]
        cov = np.cov(own.T, bias=True)
        cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov)) + LEAST_VARIANCE * np.eye(len(cov))
        apart = x - own.mean(axis=0)
        density.append(len(own) / 300 * np.exp(-0.5 * np.einsum("ni,ij,nj->n", apart, np.linalg.inv(cov), apart)) / math.sqrt(np.linalg.det(cov)))
    assert fit(training).scores(x) == pytest.approx(density[1] / (density[0] + density[1]), abs=1e-6)


def test_verdicts_by_exact_quartiles(spark):
    """Two languages whose usual word lengths differ; in each a few texts stand out by length or symbols."""
    rows, ratios = [], {}
    for i in range(2 * 130):
        draw, lang = random.Random(i), "ab"[i % 2]
        size = (14 if i % 40 < 2 else 5 if lang == "a" else 8) + i % 3
        text = ["".join(draw.choices("abdeghilmnorstu", k=size)) for _ in range(40)] + ["#"] * (12 if i % 50 == 7 else 0)
        draw.shuffle(text)
        rows.append((i, " ".join(text), lang, "s"))
        ratios[i] = {"word_length": sum(map(len, text)) / len(text), "symbol_rate": text.count("#") / len(text), "dup_line_rate": 0.0}
    found = by_id(measure_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    # Runs of symbols may repeat; the operator's own count of them is tested elsewhere.
    for i, r in found.items():
        ratios[i]["repeat_rate"] = r.n_repeat_words / r.n_words
    usual = dict.fromkeys(found, True)
    for start in (0, 1):
        group = [i for i in range(start, 260, 2) if not found[i].base_failed]
        for name, least in quality_rules.MIN_SPREAD.items():
            values = sorted(ratios[i][name] for i in group)
            low, high = (values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.75))
            slack = quality_rules.REACH * max(high - low, least)
            for i in group:
                usual[i] &= low - slack <= ratios[i][name] <= high + slack
    assert {i: r.kept for i, r in found.items()} == {i: usual[i] and not found[i].base_failed for i in found}
    assert 0 < sum(not r.kept for r in found.values()) < 40
