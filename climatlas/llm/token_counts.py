"""Counting the tokens of texts with the tokenizer's own library, without keeping the tokens.

Texts reach the library in batches of nearly equal size in bytes. A long text is first cut where
no token can reach across: at a single space between two letters or digits, if the tokenizer
splits words there. Text without such a place, or with another tokenizer, is coded in one piece.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.sources.tables import read_table

MAX_TOKENS = 4096
BATCH_BYTES = 1 << 20
#: Characters after which a text is cut at the next safe place.
PART_CHARS = 1 << 16

_WORD_GAP = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
#: Steps that part a text at every space between letters or digits.
_WORD_SPLITTERS = {"ByteLevel", "Split", "Whitespace", "WhitespaceSplit", "BertPreTokenizer"}


class PieceCounter:
    """Counts for a SentencePiece model, given as its file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        encode, pieces = self.library.encode, map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self.cuts = encode("a b") == encode("a") + encode("b") and not any("▁" in p.lstrip("▁") for p in pieces)
        self.skip = 1  # each part gets its leading space from the library

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.library.encode(texts, num_threads=1)))


class VocabularyCounter:
    """Counts for a tokenizer described by a JSON file; its truncation and padding are off."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition.decode())
        self.library.no_truncation()
        self.library.no_padding()
        rules = json.loads(definition)
        first = rules["pre_tokenizer"] or {}
        steps = first.get("pretokenizers", [first])
        self.cuts = (any(s.get("type") in _WORD_SPLITTERS and s.get("use_regex", True) for s in steps)
                     and all(s.get("type") in _WORD_SPLITTERS for s in steps)
                     and not any(_WORD_GAP.search(t["content"]) for t in rules["added_tokens"]))
        self.skip = 0

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.library.encode_batch_fast(texts, add_special_tokens=False)))


@functools.lru_cache(maxsize=2)
def token_counter(definition: bytes, is_json: bool) -> PieceCounter | VocabularyCounter:
    return (VocabularyCounter if is_json else PieceCounter)(definition)


def parts(text: str, skip: int, part_chars: int) -> Iterator[str]:
    """``text`` cut at safe places; ``skip`` of the cut's space characters are left out."""
    begin = 0
    while len(text) - begin > part_chars and (gap := _WORD_GAP.search(text, begin + part_chars)):
        yield text[begin:gap.start()]
        begin = gap.start() + skip
    yield text[begin:] if begin else text


def even_cuts(sizes: np.ndarray, limit: int) -> list[int]:
    """Bounds of runs of texts that hold about the same number of bytes, near ``limit``."""
    total = np.r_[0, np.cumsum(sizes)]
    runs = max(1, -(-int(total[-1]) // limit))
    goals = total[-1] * np.arange(1, runs) / runs
    return np.unique(np.r_[0, np.searchsorted(total, goals), len(sizes)]).tolist()


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = MAX_TOKENS, batch_bytes: int = BATCH_BYTES, part_chars: int = PART_CHARS) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``max_tokens``) of every row's text.

    A ``.json`` file is read by the tokenizers library, any other as a SentencePiece model.
    Begin, end and other special ids are not added; their strings inside a text count as the
    library takes them by default. A null text is an empty one. Rows with equal or null ids are
    counted each by itself.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    is_json = tokenizer_file.endswith(".json")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition, is_json)
        for batch in batches:
            column = batch.column("text").fill_null("")
            sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
            tokens = np.zeros(len(sizes), np.int64)
            texts, rows = [], []
            for row, text in enumerate(column.to_pylist()):
                found = list(parts(text, counter.skip, part_chars)) if counter.cuts else [text]
                texts += found
                rows += [row] * len(found)
            cuts = even_cuts(np.array([len(t.encode()) for t in texts], np.int64), batch_bytes)
            for a, b in zip(cuts, cuts[1:]):
                np.add.at(tokens, rows[a:b], counter.lengths(texts[a:b]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > max_tokens)],
                                             ["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by the model in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
