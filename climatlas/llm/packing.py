"""Packing token sequences of documents into training sequences of fixed length.

Every sequence has three limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens, which are a document's tokens from its ``loss_from`` on, such as the
answers in instruction data. Documents longer than a sequence first give off full sequences.
What is left is placed by the dot-product heuristic for vector bin packing: a sequence starts
with the longest piece and then takes the piece whose needs point most in the direction of the
room that is left. The last gap is closed with the beginning of a further document, so
sequences are full. The few tokens left at the end of a task make sequences whose lengths are
powers of two, which need no padding either.

Each task packs the documents of its own input split as they stream by, a window at a time,
so nothing is shuffled, and a lost task is simply packed again.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.text import slices
from climatlas.sources.tables import read_table

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 256
END_ID = 2
WINDOW = 512
CACHED_WORDS = 600_000

_SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "loss_tokens long")


class WordEncoder:
    """Ids of texts as little-endian 32-bit bytes, with the ids of recent words remembered.

    The tokenizer drops white space and case, and never joins words, or a word and the stop
    behind it. So a text's ids are those of its words in turn, and "Word," is "word" and ",".
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _encode(self, new: list[bytes]) -> list[bytes]:
        """Ids of each of ``new``; words of letters are coded as one text and parted at word ends."""
        texts = [w.decode() for w in new]
        if all(map(str.isalpha, texts)):
            ids = np.array(self.tokenizer.encode(" ".join(texts), add_special_tokens=False).ids, "<u4")
            ends = (np.flatnonzero(self.closes[ids]) + 1) * 4
            if len(ends) == len(new):
                data = ids.tobytes()
                return [data[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]

    def _learn(self, new: set[bytes]) -> None:
        known, before = self.known, self.before
        split, unknown = {}, set()
        for word in new:
            if (value := before.get(word)) is not None:
                known[word] = value
                continue
            stem = word.lower()
            cut = split[word] = len(stem) - (len(stem) > 1 and stem[-1] in b".," and stem[-2:-1].isalnum())
            unknown.add(stem[:cut])
            unknown.add(stem[cut:])
        unknown = [w for w in unknown if w not in known]
        letters = [w for w in unknown if w.decode().isalpha()]
        other = [w for w in unknown if not w.decode().isalpha()]
        for group in (letters, other):
            for at in range(0, len(group), 1000):
                some = group[at:at + 1000]
                known.update(zip(some, self._encode(some)))
        for word, cut in split.items():
            stem = word.lower()
            known[word] = known[stem[:cut]] + known[stem[cut:]]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.before, self.known = self.known, {}
        find = self.known.get
        split = [t.split() for t in texts]
        coded = [list(map(find, found)) for found in split]
        open_ones = [i for i, ids in enumerate(coded) if None in ids]
        self._learn({w for i in open_ones for w, ids in zip(split[i], coded[i]) if ids is None})
        for i in open_ones:
            coded[i] = map(find, split[i])
        return [b"".join(ids) for ids in coded]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


class Piece:
    """Tokens ``start`` to ``end`` of a document; loss counts from ``loss_from`` on."""

    __slots__ = ("doc", "ids", "start", "end", "loss_from")

    def __init__(self, doc, ids: bytes, start: int, end: int, loss_from: int):
        self.doc, self.ids, self.start, self.end, self.loss_from = doc, ids, start, end, loss_from

    def __len__(self) -> int:
        return self.end - self.start

    @property
    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = self.start + length
        return (Piece(self.doc, self.ids, self.start, at, self.loss_from), Piece(self.doc, self.ids, at, self.end, self.loss_from))

    def head(self, tokens: int, loss: int) -> int:
        """The longest beginning within ``tokens`` tokens and ``loss`` loss-bearing tokens."""
        return min(len(self), tokens, max(0, self.loss_from - self.start) + loss)


def pack(pieces: list[Piece], size: int, segments: int, loss: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of ``pieces``, and the pieces left for the next call (none if ``last``).

    A sequence that meets another limit before it is full is shortened to a power of two.
    """
    limits = np.array([size, segments, loss], float)
    out: list[list[Piece]] = []
    pool: list[Piece] = []
    for piece in pieces:
        while (n := piece.head(size, loss)) and (len(piece) >= size or n < len(piece)):
            n = n if n == size else 1 << (n.bit_length() - 1)
            head, piece = piece.cut(n)
            out.append([head])
        if len(piece):
            pool.append(piece)
    needs = np.array([[len(p), 1, p.loss] for p in pool], float).reshape(-1, 3)
    free = np.ones(len(pool), bool)
    left = int(needs[:, 0].sum())
    while left and (last or left >= 2 * size):
        room, chosen = limits.copy(), []
        while True:
            fits = np.flatnonzero(free & (needs <= room).all(axis=1))
            if not len(fits):
                break
            best = fits[np.argmax(needs[fits] / limits @ (room / limits))] if chosen else fits[np.argmax(needs[fits, 0])]
            free[best] = False
            chosen.append(pool[best])
            room -= needs[best]
        rest = np.flatnonzero(free)
        if room[0] and room[1] and len(rest):
            n, at = max((pool[i].head(int(room[0]), int(room[2])), i) for i in rest[:64])
            if n:
                head, pool[at] = pool[at].cut(n)
                chosen.append(head)
                needs[at] = len(pool[at]), 1, pool[at].loss
                room[0] -= n
        total = size - int(room[0])
        over = total - (1 << (total.bit_length() - 1)) if total < size else 0
        while over:  # back to the pool
            piece = chosen.pop()
            if len(piece) > over:
                head, piece = piece.cut(len(piece) - over)
                chosen.append(head)
            over -= len(piece)
            pool.append(piece)
            needs, free = np.vstack([needs, [len(piece), 1, piece.loss]]), np.r_[free, True]
        out.append(chosen)
        left -= sum(map(len, chosen))
    return out, [pool[i] for i in np.flatnonzero(free)]


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   loss_from_col: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, max_segments: int = MAX_SEGMENTS,
                   max_loss_tokens: int | None = None) -> DataFrame:
    """Pieces of all documents with their places in training sequences.

    A document's ids are those of its text and an end id; each lies in exactly one piece. A
    null text is an empty one. ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit numbers and ``doc_tokens`` the length of the whole document. Rows with equal or
    null ids are packed each by itself. All tokens bear loss unless ``loss_from_col`` names
    the column with the first that does.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    loss_limit = max_loss_tokens or sequence_tokens

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), np.array([END_ID], "<u4").tobytes()
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        waiting: list[Piece] = []

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            found = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    found.append((p.doc, p.start, len(p), zlib.crc32(memoryview(p.ids)[4 * p.start:4 * p.end]), len(p.ids) // 4,
                                  sequence, offset, p.loss))
                    offset += len(p)
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        types, names = [], [id_col, *(c.split()[0] for c in _SCHEMA.split(", "))]
        for batch in batches:
            types = types or [batch.schema.field("id").type, *[pa.int64()] * (len(names) - 1)]
            ids, loss_from = batch.column("id").to_pylist(), batch.column("loss_from").to_pylist()
            for texts in slices(batch.column("text")):
                coded = encoder([texts.raw(i) for i in range(len(texts))])
                for i, value in enumerate(coded, texts.first):
                    value += end
                    waiting.append(Piece(ids[i], value, 0, len(value) // 4, loss_from[i] or 0))
                if len(waiting) >= WINDOW:
                    done, waiting = pack(waiting, sequence_tokens, max_segments, loss_limit, False)
                    if done:
                        yield rows(done)
        done, _ = pack(waiting, sequence_tokens, max_segments, loss_limit, True)
        if done:
            yield rows(done)

    id_type = docs.schema[id_col].dataType.simpleString()
    loss = F.col(loss_from_col).cast("long") if loss_from_col else F.lit(0).cast("long")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), loss.alias("loss_from"))
            .mapInArrow(packed, f"`{id_col}` {id_type}, {_SCHEMA}"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
