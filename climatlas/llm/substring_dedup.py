"""Passages that repeat across documents, by MinHash banding of overlapping paragraphs.

Copied passages rarely sit on line breaks, so every 24 words in a row count as a paragraph. Its
band is the smallest hash among its runs of 16 words. Passages of 50 words have at least 24
equal words in a row, even with edits that leave them a similarity of 0.8, and so share a band.
Neighbouring paragraphs mostly have the same smallest run, so a text has a band for every five
words or so. Texts that collide are aligned word by word. What lies between equal stretches belongs to
the passage if the whole of it, 50 words or more, has an exact Jaccard similarity of 0.8 in
five-word shingles on both sides.

A text meets the first document of each of its bands. Documents that share a band but no passage
with its first document, such as users of a common phrase, are parted by a second band: they
meet again by pairs of bands that stand close to each other. Documents linked by passages
are clustered by connected components; the first one of a cluster keeps all its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.llm.components import components
from climatlas.llm.key_filter import rows_with_keys
from climatlas.llm.storage import Scratch
from climatlas.llm.text import mix, slices, words
from climatlas.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MIN_PASSAGE_WORDS = 50
#: Doublings of a run's length (16 words), and runs in a paragraph.
RUN_DOUBLINGS = 4
PARAGRAPH_RUNS = 9
#: Bands within so many words of each other make a pair.
PAIR_WORDS = 64
PAIRS = 12

_STEP = np.uint64(0xA24BAED4963EE407)


def word_runs(value: np.ndarray, doublings: int) -> np.ndarray:
    """A hash of the ``2 ** doublings`` words from each word on, from the hashes of the words."""
    for k in range(doublings):
        value = mix(value[:-(1 << k)] * _STEP + value[1 << k:])
    return value


def _bands(batches):
    """The smallest run of every paragraph: text, place of its first word, and hash."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            found = words(texts)
            run = word_runs(found.hash, RUN_DOUBLINGS) if len(found.hash) >= 1 << RUN_DOUBLINGS else found.hash[:0]
            inside = np.flatnonzero(found.text[:len(run)] == found.text[len(found.text) - len(run):])
            run = run[inside]
            if len(run) > PARAGRAPH_RUNS:
                least = np.lib.stride_tricks.sliding_window_view(run, PARAGRAPH_RUNS).argmin(axis=1)
                chosen = np.unique(least + np.arange(len(least)))
                inside, run = inside[chosen], run[chosen]
            text = found.text[inside]
            word = inside - np.searchsorted(found.text, np.arange(len(texts)))[text]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text + texts.first)), pa.array(word.astype(np.int32)),
                                              pa.array(run.view(np.int64))], ["id", "word", "band"])


def _word_arrays(batches):
    """Per text a short hash of each word, and the characters at which the words begin and the text ends."""
    for batch in batches:
        hashes, begins = [], []
        for texts in slices(batch.column("text")):
            found = words(texts)
            chars = np.cumsum(np.r_[0, texts.starts_char()])
            limits = np.searchsorted(found.text, np.arange(len(texts) + 1))
            small = (found.hash >> np.uint64(48)).astype(np.uint16)  # five in a row tell shingles apart
            for i, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
                hashes.append(small[a:b].tobytes())
                begins.append((chars[np.r_[found.start[a:b], texts.offsets[i + 1]]] - chars[texts.offsets[i]]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(hashes, pa.binary()), pa.array(begins, pa.list_(pa.int32()))],
                                         ["id", "hashes", "begins"])


def _equal_stretches(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Rows (place in ``x``, place in ``y``, length) of stretches that both have, in the order of ``x``."""
    order = np.argsort(y, kind="stable")
    at = np.minimum(np.searchsorted(y[order], x), len(y) - 1)
    place = np.where(y[order[at]] == x, order[at], -1)
    hits = np.flatnonzero(place >= 0)
    out, i, shift = [], 0, 0
    while (k := np.searchsorted(hits, i)) < len(hits):
        i = int(hits[k])
        j = i + shift if 0 <= i + shift < len(y) and y[i + shift] == x[i] else int(place[i])
        n = min(len(x) - i, len(y) - j)
        differ = x[i:i + n] != y[j:j + n]
        size = int(differ.argmax()) if differ.any() else n
        out.append((i, j, size))
        i, shift = i + size, j - i
    return np.array(out, np.int64).reshape(-1, 3)


def similar_passages(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of ``own`` that are similar to a passage of ``other``; both are hashes of words."""
    x, y = (word_runs(v.astype(np.uint64), 2)[:-1] * _STEP + v[SHINGLE_WORDS - 1:] for v in (own, other))
    if not len(x) or not len(y):
        return []
    i, j, size = _equal_stretches(x, y).T
    if len(i) > 2:  # a common phrase inside an edit may lead elsewhere
        stray = (j[:-2] < j[2:]) & ((j[1:-1] < j[:-2]) | (j[1:-1] > j[2:]))
        keep = np.r_[True, ~stray, True]
        i, j, size = i[keep], j[keep], size[keep]
    turns = np.r_[np.flatnonzero(j[1:] < j[:-1] + size[:-1]) + 1, len(i)]
    both, out = np.cumsum(np.r_[0, size]), []
    for a in range(len(i)):
        b = slice(a, turns[np.searchsorted(turns, a, "right")])
        shared = both[b.start + 1:b.stop + 1] - both[a]
        end = i[b] + size[b]
        total = end - i[a] + j[b] + size[b] - j[a] - shared
        good = np.flatnonzero((shared >= MIN_SIMILARITY * total) & (end - i[a] + SHINGLE_WORDS - 1 >= MIN_PASSAGE_WORDS))
        if len(good):
            first, last = int(i[a]), int(end[good[-1]]) + SHINGLE_WORDS - 1
            if out and first <= out[-1][1]:
                first, last = out[-1][0], max(last, out.pop()[1])
            out.append((first, last))
    return out


def _aligned(batches):
    for batch in batches:
        rows = []
        for own, first, x, y in zip(*(batch.column(c) for c in ("id", "first", "x", "y"))):
            x, y = (np.frombuffer(v.as_py(), np.uint16) for v in (x, y))
            rows += [(own.as_py(), a, b, first.as_py()) for a, b in similar_passages(x, y)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 4], ["id", "word", "last_word", "first"])


def _firsts(bands: DataFrame) -> DataFrame:
    """``(band, first, n)`` of the bands that several documents have; ``n`` counts rows."""
    return (bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
            .where("first < last").drop("last"))


def _pairs(bands: DataFrame, firsts: DataFrame) -> DataFrame:
    return bands.join(firsts, "band").where("id <> first").select("id", "first").distinct()


def _close_bands(bands: DataFrame) -> DataFrame:
    """A band for each two bands of a document that are close to each other."""
    after = Window.partitionBy("id").orderBy("word", "band")
    later = F.array(*[F.struct(F.lead("word", k).over(after).alias("word"), F.lead("band", k).over(after).alias("band")) for k in range(1, PAIRS + 1)])
    return (bands.withColumn("later", later).select("id", F.col("word").alias("at"), F.col("band").alias("one"), F.inline("later"))
            .where(F.col("word") - F.col("at") <= PAIR_WORDS).select("id", F.xxhash64("one", "band").alias("band")))


def _align(texts: DataFrame, pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Passages of ``id`` that ``first`` has as well, for each of ``pairs(id, first)``."""
    near = pairs.select("id").union(pairs.select("first"))
    arrays = scratch.keep(rows_with_keys(texts, near, "id").mapInArrow(_word_arrays, "id long, hashes binary, begins array<int>"), "words")
    found = (pairs.join(arrays.select("id", F.col("hashes").alias("x")), "id")
             .join(arrays.select(F.col("id").alias("first"), F.col("hashes").alias("y")), "first")
             .mapInArrow(_aligned, "id long, word long, last_word long, first long"))
    at = lambda word: F.get("begins", F.col(word).cast("int")).cast("long")
    placed = scratch.keep(found.join(arrays.select("id", "begins"), "id")
                          .select("id", "word", "last_word", at("word").alias("begin"), at("last_word").alias("finish"), "first"), "aligned")
    scratch.drop(arrays)
    return placed


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``docs`` that an earlier document, by id, has as well.

    One row for each passage: ``doc_id``, ``begin`` and ``length`` in characters, ``n_words``,
    ``first_doc_ids``, the earlier documents that it was found in, and ``cluster_id``, the first of all
    documents linked by passages. Repeats within one document are not reported. Null and empty
    texts have no passages; rows without an id are left out. Ids are expected once each.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    bands = texts.mapInArrow(_bands, "id long, word int, band long")
    firsts = scratch.keep(_firsts(bands), "firsts")
    # The texts are read again, which costs less than keeping a band for every few words of the corpus.
    shared = scratch.keep(rows_with_keys(bands, firsts, "band").join(firsts, "band"), "shared")
    pairs = scratch.keep(shared.where("id <> first").select("id", "first").distinct(), "pairs")
    passages = _align(texts, pairs, scratch)

    part = lambda word: F.floor(F.col(word) / PAIR_WORDS)
    covered = passages.select(F.col("id").alias("in_id"), "word", "last_word", F.explode(F.sequence(part("word"), part("last_word"))).alias("part"))
    open_bands = shared.where("n > 2").select("id", F.col("word").alias("at"), "band").join(
        covered, (F.col("id") == F.col("in_id")) & (part("at") == F.col("part")) & F.col("at").between(F.col("word"), F.col("last_word") - 1),
        "left_anti").withColumnRenamed("at", "word")
    close = scratch.keep(_close_bands(open_bands), "close-bands")
    more = scratch.keep(_pairs(close, _firsts(close)).join(pairs, ["id", "first"], "left_anti"), "pairs")
    scratch.drop(shared, close, firsts)
    passages = scratch.keep(passages.union(_align(texts, more, scratch)), "passages")
    clusters = components(passages.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())

    # Passages found in several documents overlap: they become one.
    in_order = Window.partitionBy("id").orderBy("word", "last_word")
    before = F.max("last_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (passages.withColumn("opens", F.coalesce(F.col("word") > before, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "passage")
            .agg(F.min("begin").alias("begin"), (F.max("finish") - F.min("begin")).alias("length"),
                 (F.max("last_word") - F.min("word")).alias("n_words"), F.array_sort(F.collect_set("first")).alias("first_doc_ids"))
            .join(clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster_id")), "id", "left")
            .select(F.col("id").alias(id_col), "begin", "length", "n_words", "first_doc_ids", "cluster_id"))


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without ``passages``; a document of which no word is left goes."""
    cuts = passages.groupBy(F.col(id_col).alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("begin", "length"))).alias("cuts"))
    end = lambda i: F.when(i > 0, F.element_at("cuts", i)["begin"] + F.element_at("cuts", i)["length"]).otherwise(0)
    piece = lambda i: F.substring(text_col, (end(i) + 1).cast("int"), F.when(
        i < F.size("cuts"), F.element_at("cuts", i + 1)["begin"] - end(i)).otherwise(F.length(text_col)).cast("int"))
    left = F.array_join(F.transform(F.sequence(F.lit(0), F.size("cuts")), piece), "")
    return (docs.join(cuts, docs[id_col] == cuts.cut_id, "left")
            .withColumn(text_col, F.when(F.col("cuts").isNull(), F.col(text_col)).otherwise(left))
            .where(F.col("cuts").isNull() | F.col(text_col).rlike("[^ \\t\\n\\x0B\\f\\r]")).select(docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated passage of the corpus."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
