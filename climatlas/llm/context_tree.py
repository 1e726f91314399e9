"""Scoring texts with a context tree over bytes, next to a plain word model.

Context-tree weighting: every byte is eight binary decisions. In each context, of zero to four
preceding bytes, each decision has a Krichevsky-Trofimov estimate from its training counts.
A context's estimate is mixed with those of its longer contexts; the weight is the share that
it has in the probability of all training text. A context that training never met leaves the
decision to the longest one it did. The negative logarithm of the outcome is the code length.

The counts cover the whole corpus and stay distributed. Documents are dealt into blocks of
about 16 MB; a block sends each of its words and five-byte runs once, with its count, and gets
the corpus's counts and probabilities for just these back. So no table of the whole
vocabulary is ever sent to every task, however large the corpus is.

Texts are scored as their lower-case words with one space between and a line end behind.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.llm.storage import stored
from climatlas.llm.text import Texts, Words, slices, words
from climatlas.sources.tables import read_table

DEPTH = 4
BLOCK_BYTES = 16 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def lower(texts: Texts) -> Texts:
    upper = (texts.data >= 65) & (texts.data <= 90)
    return Texts(texts.first, texts.data + np.uint8(32) * upper, texts.offsets)


def byte_runs(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and run (four preceding bytes and the byte itself) of each scored byte."""
    n = len(texts)
    empty = np.flatnonzero(np.bincount(found.text, minlength=n) == 0)
    text = np.r_[found.text, empty]
    length = np.r_[found.end - found.start, np.zeros(len(empty), np.int64)]
    order = np.argsort(text, kind="stable")
    text, length = text[order], length[order]
    opens, closes = np.r_[True, text[1:] != text[:-1]], np.r_[text[1:] != text[:-1], True]
    room = length + 1 + DEPTH * opens  # zero bytes in front of each text
    last = np.cumsum(room) - 1
    line = np.zeros(room.sum() if n else 0, np.uint64)
    inside = np.ones(len(line), bool)
    inside[last] = False
    head = (last - length)[opens]
    for k in range(1, DEPTH + 1):
        inside[head - k] = False
    spans = np.zeros(len(texts.data) + 1, np.int8)
    spans[found.start] += 1
    spans[found.end] -= 1
    line[inside] = texts.data[np.cumsum(spans[:-1]) > 0]
    line[last] = np.where(closes, 10, 32)
    inside[last] = True
    run = line.copy()
    for k in range(1, DEPTH + 1):
        run[k:] |= line[:-k] << np.uint64(8 * k)
    return np.repeat(text, room)[inside], run[inside].view(np.int64)


class Lookup:
    """Values by 64-bit key for whole arrays: a direct table, and a search for what collides."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(8, int(len(keys) * 4).bit_length())
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << bits, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _ODD) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def _block_counts(block: tuple, docs: pa.Table) -> pa.Table:
    """Training counts of the words (kind 0) and byte runs (kind 1) of a block, unseen ones with 0."""
    parts: dict[int, tuple[list, list]] = {0: ([], []), 1: ([], [])}
    for batch in docs.to_batches():
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            texts = lower(texts)
            learn = training[texts.first:texts.first + len(texts)]
            found = words(texts)
            for kind, (text, key) in enumerate(((found.text, found.hash.view(np.int64)), byte_runs(texts, found))):
                own = learn[text]
                for flag in (True, False):
                    values, count = np.unique(key[own == flag], return_counts=True)
                    parts[kind][0].append(values)
                    parts[kind][1].append(count * flag)
    out = {kind: _counted(*p) for kind, p in parts.items()}
    n = len(out[0][0]) + len(out[1][0])
    return pa.table({"block": pa.array(np.full(n, block[0].as_py()), pa.int32()), "kind": pa.array(np.repeat([0, 1], [len(out[0][0]), len(out[1][0])]), pa.int32()),
                     "key": np.concatenate([out[0][0], out[1][0]]), "n": np.concatenate([out[0][1], out[1][1]])})


def _block_scores(docs: pa.Table, values: pa.Table) -> pa.Table:
    """Per document its tokens and sums; and one row without id: the block's new known words."""
    kind, key, value, first = (values.column(c).to_numpy() for c in ("kind", "key", "value", "first"))
    count, chance = (Lookup(key[kind == k], value[kind == k]) for k in (0, 1))
    out = [[None], [None], [0], [0], [float(((kind == 0) & first & (value > 0)).sum())], [0.0]]
    for batch in docs.to_batches():
        ids, held_out = batch.column("id").to_pylist(), batch.column("held_out").to_pylist()
        for texts in slices(batch.column("text")):
            texts, n = lower(texts), len(texts)
            found = words(texts)
            seen = count(found.hash.view(np.int64)) if len(found.text) else np.zeros(0)
            text, run = byte_runs(texts, found)
            own = slice(texts.first, texts.first + n)
            for column, part in zip(out, (
                    ids[own], held_out[own], np.bincount(found.text, minlength=n), np.bincount(found.text, seen > 0, n).astype(int),
                    np.bincount(found.text, np.log10(seen + 1), n), np.bincount(text, chance(run), n))):
                column.extend(part)
    names = ["id", "held_out", "n_words", "n_known", "counts", "score"]
    kinds = [docs.schema.field("id").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return pa.table([pa.array(c, k) for c, k in zip(out, kinds)], names)


def _log_gamma(x: Column) -> Column:
    """Stirling's series after six steps of the recurrence; exact to nine places from 0.5 on."""
    steps, y = x, x + 6
    for k in range(1, 6):
        steps = steps * (x + k)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(steps)


def _with_weights(nodes: DataFrame, leaf: bool) -> DataFrame:
    """Log probability ``own`` by the node's estimate, ``all`` by its whole subtree, and the share."""
    zero, one = F.col("zeros") + 0.5, F.col("ones") + 0.5
    nodes = nodes.withColumn("own", _log_gamma(zero) + _log_gamma(one) - _log_gamma(zero + one) - math.log(math.pi))
    if leaf:
        return nodes.withColumns({"all": F.col("own"), "share": F.lit(1.0)})
    top = F.greatest("own", "below")
    whole = top + F.log(0.5 * (F.exp(F.col("own") - top) + F.exp(F.col("below") - top)))
    return nodes.withColumn("all", whole).withColumn("share", 0.5 * F.exp(F.col("own") - F.col("all"))).drop("below")


def run_probabilities(runs: DataFrame) -> DataFrame:
    """``(key, value)``: log10 probability of each run's last byte, from ``runs(key, n)``."""
    decisions = runs.selectExpr("key", "shiftright(key, 8) AS context", "n", "explode(sequence(0, 7)) AS step").selectExpr(
        "key", "context", "n", "CAST(shiftleft(1, step) | shiftright(key & 255, 8 - step) AS INT) AS node",
        "CAST(shiftright(key & 255, 7 - step) & 1 AS INT) AS bit")
    counts = decisions.groupBy("context", "node").agg(F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"),
                                                      F.sum(F.col("n") * F.col("bit")).alias("ones"))
    levels = [stored(_with_weights(counts, True), "contexts")]
    for depth in range(DEPTH - 1, -1, -1):
        above = (levels[0].groupBy(F.col("context").bitwiseAND((1 << 8 * depth) - 1).alias("context"), "node")
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("all").alias("below")))
        levels.insert(0, stored(_with_weights(above, False), "contexts"))
    # From the root down: what is settled so far, the weight still open, and the chance of a 0.
    estimate = (F.col("zeros") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    known = F.col("zeros") + F.col("ones") > 0
    state = levels[0].select("context", "node", (F.col("share") * estimate).alias("settled"), (1 - F.col("share")).alias("open"),
                             estimate.alias("zero"))
    for depth in range(1, DEPTH + 1):
        upper = state.select(F.col("context").alias("upper"), "node", "settled", "open", F.col("zero").alias("shorter"))
        state = stored(levels[depth].withColumn("upper", F.col("context").bitwiseAND((1 << 8 * (depth - 1)) - 1))
                       .join(upper, ["upper", "node"])
                       .select("context", "node", (F.col("settled") + F.col("open") * F.col("share") * estimate).alias("settled"),
                               (F.col("open") * (1 - F.col("share"))).alias("open"),
                               F.when(known, F.col("settled") + F.col("open") * estimate).otherwise(F.col("shorter")).alias("zero")),
                       "mixtures")
    chance = F.when(F.col("bit") == 0, F.col("zero")).otherwise(1 - F.col("zero"))
    return decisions.join(state, ["context", "node"]).groupBy("key").agg(F.sum(F.log10(chance)).alias("value"))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text by the word model and by the context tree.

    Documents with ``crc32(doc_id) mod 7 = 2`` are held out of all counts. ``n_tokens`` counts the
    words and one end; the word model adds one to every count. A null text is an empty one.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    texts = docs.select(F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"), F.col(id_col).alias("id"),
                        held_out.alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stored(texts.groupBy("block").applyInArrow(_block_counts, "block int, kind int, key long, n long"), "counts")
    by_key = Window.partitionBy("key")
    word_counts = counts.where("kind = 0").select(
        "block", "kind", "key", F.sum("n").over(by_key).cast("double").alias("value"), (F.min("block").over(by_key) == F.col("block")).alias("first"))
    runs = counts.where("kind = 1")
    chances = stored(run_probabilities(stored(runs.groupBy("key").agg(F.sum("n").alias("n")), "runs")), "chances")
    values = word_counts.unionByName(runs.join(chances, "key").select("block", "kind", "key", "value", F.lit(False).alias("first")))
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = stored(texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        _block_scores, f"id {id_type}, held_out boolean, n_words long, n_known long, counts double, score double")
        .withColumn("summary", F.col("held_out").isNull()), "scores")
    total = scored.agg(F.coalesce(F.sum(F.when(~F.col("held_out") & ~F.col("summary"), F.col("n_words") + 1)), F.lit(0)),
                       F.count(F.when(~F.col("held_out") & ~F.col("summary"), 1)),
                       F.coalesce(F.sum(F.when(F.col("summary"), F.col("counts"))), F.lit(0.0))).first()
    n_train, n_docs, n_distinct = int(total[0]), int(total[1]), int(total[2]) + (total[1] > 0)
    return scored.where("NOT summary").select(
        F.col("id").alias(id_col), "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_docs > 0)).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("counts") + math.log10(n_docs + 1) - (F.col("n_words") + 1) * math.log10(n_train + n_distinct + 1)).alias("base_score"),
        "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"))
