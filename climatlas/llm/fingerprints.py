"""Fingerprints of documents that stay alike when the text is edited in places.

Context-triggered piecewise hashing: a hash rolls over the last seven bytes, and wherever it
is a multiple of the block size a chunk ends. An edit moves no boundary beyond its own
surroundings. Each chunk gives one of 64 characters; the signature is the string of these,
kept for a block size that yields up to 64 of them and for twice that size. Two fingerprints
are compared by the edit distance of signatures with equal block sizes.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatlas.llm.storage import stored
from climatlas.sources.tables import broadcast_lookup, read_table

LENGTH = 64
LEAST_BLOCK = 3
WINDOW = 7
#: Signatures without a common run of this length are taken for unrelated.
COMMON = 4
#: Ids in a block of neighbouring documents that one task reads in order.
BLOCK_IDS = 4096

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_FACTORS = (np.uint64(0x2545F491) ** np.arange(1, WINDOW + 1, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)
_SEGMENT = 1 << 20


def _ends(data: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks at ``block``, and the rolling hash there."""
    ends, values = [], []
    source = np.frombuffer(data, np.uint8)
    for at in range(0, len(source), _SEGMENT):
        part = source[max(0, at - WINDOW + 1):at + _SEGMENT].astype(np.uint64) + np.uint64(1)
        rolled = part * _FACTORS[0]
        for k in range(1, min(WINDOW, len(part))):
            rolled[k:] += part[:-k] * _FACTORS[k]
        rolled = (rolled[min(at, WINDOW - 1):] * np.uint64(0x9E3779B1)) >> np.uint64(20)
        found = np.flatnonzero(rolled % np.uint64(block) == 0)
        ends.append(found + at + 1)
        values.append(rolled[found])
    return (np.concatenate(ends), np.concatenate(values)) if ends else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _signature(data: bytes, ends: np.ndarray, most: int) -> str:
    limits = [0, *ends[:most - 1].tolist()]
    if limits[-1] < len(data):
        limits.append(len(data))
    return "".join(_LETTERS[zlib.crc32(data[a:b]) & 63] for a, b in zip(limits, limits[1:]))


def fingerprint(data: bytes) -> str:
    """``block size:signature:signature at twice the size``; equal bytes have equal ones."""
    block = LEAST_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    ends, values = _ends(data, max(LEAST_BLOCK, block // 2))
    fits = values % np.uint64(block) == 0
    if block > LEAST_BLOCK and fits.sum() < LENGTH // 2:  # long chunks: one step finer
        block //= 2
        fits[:] = True
    double = values % np.uint64(2 * block) == 0
    return f"{block}:{_signature(data, ends[fits], LENGTH)}:{_signature(data, ends[double], LENGTH // 2)}"


def _alike(a: str, b: str) -> float:
    """One less the edit distance (insertions and deletions) as a share of both lengths."""
    if a == b:
        return 1.0
    if not any(a[i:i + COMMON] in b for i in range(len(a) - COMMON + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for letter in b:  # a zero bit for every step of the longest common subsequence
        hit = row & places.get(letter, 0)
        row = ((row + hit) | (row - hit)) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness, from 0 to 1, of two fingerprints; 0 if no block size is common to both."""
    (n, *x), (m, *y) = a.split(":"), b.split(":")
    sizes = {int(n): x[0], 2 * int(n): x[1]}
    pairs = [(sizes[size], other) for size, other in ((int(m), y[0]), (2 * int(m), y[1])) if size in sizes]
    return max((_alike(p, q) for p, q in pairs), default=0.0)


def _compare(batches):
    """Rows come in order; a document is compared with the row behind it in its block."""
    before = None
    for batch in batches:
        out = []
        for block, guest, doc, text in zip(*(batch.column(c).to_pylist() for c in ("block", "guest", "id", "text"))):
            own = None if guest else fingerprint(text.encode())
            if before and before[0] == block:
                _, last, old, mark = before
                half = len(old) // 2
                edited = (old[:len(old) - half] + text[:half]).encode()
                changed, own = fingerprint(edited), own or fingerprint(text.encode())
                out.append((last, len(old), hashlib.sha256(edited).hexdigest(), mark, changed, likeness(mark, changed),
                            likeness(mark, own)))
            before = None if guest else (block, doc, text, own)
        columns = list(zip(*out)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _NAMES)


_NAMES = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document, set against an edited text and the next document.

    The next document is that with the next smaller id, and the first one after the last. In
    the edited text the second half is replaced by as much of the next document's beginning.
    A null text is an empty one. Rows without an id have no next and are left out.

    Texts are shuffled once, into blocks of neighbouring ids. The first document of a block is
    also sent to the block above, as the next one of its last document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    block = F.floor(F.col("id") / BLOCK_IDS)
    tops = stored(texts.select("id").groupBy(block.alias("block")).agg(F.max("id").alias("top")), "blocks")
    order = Window.orderBy("block")  # one row for each block
    last = tops.agg(F.max("top")).first()[0]
    guests = stored(tops.select(F.coalesce(F.lag("top").over(order), F.lit(last).cast("long")).alias("top"),
                                F.col("block").alias("target")), "guests")
    placed = texts.join(broadcast_lookup(guests), texts.id == guests.top, "left").select(
        F.explode(F.array_compact(F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")), F.when(
            F.col("target").isNotNull(), F.struct(F.col("target").alias("block"), F.lit(True).alias("guest")))))).alias("to"), "id", "text")
    return (placed.select("to.block", "to.guest", "id", "text").repartition("block")
            .sortWithinPartitions("block", "guest", F.desc("id"))
            .mapInArrow(_compare, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_col))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents of the corpus."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
