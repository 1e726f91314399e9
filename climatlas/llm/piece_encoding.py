"""SentencePiece encoding that keeps track of the original bytes, and decoding.

The model's compiled character map is a double-array trie. Normalisation replaces, from left
to right, the longest prefix that the trie holds, and notes how many original bytes every
normalised character stands for. Byte-pair merging then works on characters, so each piece
projects to a span of the original text by adding these counts up.

Vocabularies trained on split words have no piece that goes on into the next word. Texts are
then encoded word by word, and what a word gives is remembered for the next time.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import math
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.text import slices
from climatlas.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 300_000
#: Longer words are merged with a queue, which takes n log n steps instead of n squared.
SHORT_WORD = 48
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class CharacterMap:
    """Longest-prefix replacement by a compiled character map (empty: every character stays)."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, str] | None:
        """Length of the longest mapped prefix of ``data[at:]``, and what it becomes."""
        best, node, place = None, 0, 0
        if self.units:
            node = self._below(self.units[0])
        for place in range(at, len(data) if self.units else at):
            node ^= data[place]
            unit = self.units[node]
            if unit & 0x800000FF != data[place]:
                break
            node ^= self._below(unit)
            if unit >> 8 & 1:
                best = place + 1 - at, self.units[node] & 0x7FFFFFFF
        if best is None:
            return None
        begin = best[1]
        return best[0], self.replacements[begin:self.replacements.index(b"\0", begin)].decode()

    @staticmethod
    def _below(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def __call__(self, text: str) -> tuple[str, list[int]]:
        """The normalised text, and the original bytes that each of its characters stands for."""
        if not self.units:
            return text, [len(c.encode()) for c in text]
        data, at, out, sizes = text.encode(), 0, [], []
        while at < len(data):
            found = self.longest(data, at)
            if found is None:
                n = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                found = n, data[at:at + n].decode()
            at += found[0]
            out.append(found[1])
            if found[1]:
                sizes += [0] * (len(found[1]) - 1) + [found[0]]
            elif sizes:  # dropped characters belong to the one before
                sizes[-1] += found[0]
        return "".join(out), sizes


class PieceEncoder:
    """Encoding and decoding with a byte-pair SentencePiece model, given as its file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("only byte-pair models that mark spaces in front of words are read")
        self.normalize = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.pieces = [p.piece for p in proto.pieces]
        self.types = [p.type for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.ranks = {p.piece: -p.score for p in proto.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = self.types.index(_UNKNOWN)
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.surfaces = [self._surface(i) for i in range(len(self.pieces))]
        self.known: dict[str, tuple[int, bytes, bytes, bytes]] = {}
        self.before = self.known

    def merge(self, text: str) -> list[str]:
        """Parts of ``text`` after merging, again and again, the best-scored adjacent pair."""
        parts = list(text)
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank, never = self.ranks.get, math.inf
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        right = list(range(1, len(parts) + 1))
        left = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (rank := self.ranks.get(pair := parts[a] + parts[b])) is not None:
                heapq.heappush(queue, (rank, a, pair))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, a, pair = heapq.heappop(queue)
            b = right[a]
            if not parts[a] or b >= len(parts) or parts[a] + parts[b] != pair:
                continue
            parts[a], parts[b] = pair, ""
            right[a] = right[b]
            if right[a] < len(parts):
                left[right[a]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in parts if p]

    def _word(self, text: str, sizes: list[int]) -> tuple[int, bytes, bytes, bytes]:
        """Number of ids, their decimal text, the original bytes of each, and the decoded text."""
        ids, spans, at = [], [], 0
        for part in self.merge(text):
            size = sum(sizes[at:at + len(part)])
            at += len(part)
            if (piece := self.ids.get(part)) is not None:
                ids.append(piece)
            elif self.bytes:  # an unknown character: one id for each of its bytes
                coded = part.encode()
                ids += [self.bytes[byte] for byte in coded]
                spans += [0] * (len(coded) - 1)
            else:
                ids.append(self.unknown)
            spans.append(size)
        return len(ids), ",".join(map(str, ids)).encode(), array("I", spans).tobytes(), b"".join([self.surfaces[i] for i in ids])

    def _surface(self, piece: int) -> bytes:
        """What an id decodes to, with a space for each mark."""
        if self.types[piece] == _BYTE:
            return bytes([int(self.pieces[piece][1:-1], 16)])
        if self.types[piece] == _CONTROL:
            return b""
        return " ⁇ ".encode() if piece == self.unknown else self.pieces[piece].replace(SPACE, " ").encode()

    def encode(self, text: str) -> tuple[int, bytes, np.ndarray, bytes]:
        """Number of ids, ids in decimals with commas, end of each piece in the original, decoded text.

        The first piece begins at byte 0 and each other one where the last ended.
        """
        if len(self.known) > CACHED_WORDS:
            self.before, self.known = self.known, {}
        known = self.known
        plain = not (self.normalize.units or self.squeeze or SPACE in text or "  " in text) and self.by_word and self.prefix
        if plain and text and text[0] != " " and text[-1] != " ":
            found = text.split(" ")
            parts = list(map(known.get, found))
            if None in parts:
                for word in found:
                    if word not in known:
                        known[word] = self.before.get(word) or self._word(
                            SPACE + word, [1] * (len(word) + 1) if word.isascii() else [1, *(len(c.encode()) for c in word)])
                parts = [known[word] for word in found]
            extra = 1  # the first word has no space of its own
        else:
            text, sizes = self.normalize(text)
            extra = 0
            if self.squeeze:
                text, sizes = self._squeezed(text, sizes)
            if self.prefix and text:
                text, sizes = " " + text, [0, *sizes]
            text = text.replace(" ", SPACE)
            words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text) if self.by_word else [text] * bool(text)
            ends = np.cumsum([0, *map(len, words)]).tolist()
            parts = [self._word(w, sizes[a:b]) for w, a, b in zip(words, ends, ends[1:])]
        count, ids, spans, out = zip(*parts) if parts else ((), (), (), ())
        ends = np.cumsum(np.frombuffer(b"".join(spans), "<u4"), dtype=np.int64) - extra
        decoded = b"".join(out).decode("utf-8", "replace").encode()
        return sum(count), b",".join(ids), ends, decoded[1:] if self.prefix and decoded[:1] == b" " else decoded

    @staticmethod
    def _squeezed(text: str, sizes: list[int]) -> tuple[str, list[int]]:
        """Without spaces at the ends and behind spaces; their bytes go to the character before."""
        out, kept = [], []
        for char, size in zip(text, sizes):
            if char == " " and (not out or out[-1] == " "):
                if kept:
                    kept[-1] += size
                continue
            out.append(char)
            kept.append(size)
        if out and out[-1] == " ":
            out.pop()
            last = kept.pop()
            if kept:
                kept[-1] += last
        return "".join(out), kept


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_pieces: bool = False) -> DataFrame:
    """Digests of the ids and of the decoded text of every row; a null text is an empty one.

    ``spanned_bytes`` is the end of the last piece in the original text. ``with_pieces`` adds the
    ``ids`` themselves and the ``ends`` of their spans, in bytes of the original text.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encoded(batches):
        encoder = piece_encoder(model)
        for batch in batches:
            out = []
            for texts in slices(batch.column("text")):
                for i in range(len(texts)):
                    n, ids, ends, decoded = encoder.encode(texts.raw(i).decode())
                    row = (n, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), int(ends[-1]) if n else 0)
                    out.append(row + ((list(map(int, ids.split(b","))) if n else [], ends.tolist()) if with_pieces else ()))
            columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *names])

    names = ["n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes", "ids", "ends"][:6 if with_pieces else 4]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())][:len(names)]
    types = ["long", "string", "string", "long", "array<int>", "array<long>"]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encoded, f"id {docs.schema[id_col].dataType.simpleString()}, {schema}").withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus, encoded with the model in the folder that TOKENIZER_DIR names."""
    return encode_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
