"""Quality rules for documents, with limits that adapt to each language and source.

Each text is measured once: words, symbols, repeated lines and repeated five-word runs. A few
fixed base rules reject what no source should hold. For the rest, quantile sketches of four
ratios are kept for each language and source; a document is rejected if a ratio lies far
outside the middle half of its own group. Sketches can be merged, so a group with few
documents is judged by the sketch of its language, and a small language by that of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.storage import stored
from climatlas.llm.text import Texts, Words, lines, mix, shingles, slices, span_hashes, words
from climatlas.sources.tables import read_table

#: Ratio -> the least spread (distance between quartiles) that is assumed for a group.
MIN_SPREAD = {"symbol_rate": 0.1, "word_length": 0.7, "dup_line_rate": 0.1, "repeat_rate": 0.05}
#: A ratio may lie this many spreads outside the quartiles.
REACH = 3.0
#: Groups with fewer documents use their language's limits.
MIN_GROUP = 100
SKETCH_SIZE = 2000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WINDOW = 5


def repeated(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Flags of the values that occur more than once in their own text."""
    key = value ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.sort(key)
    return np.isin(key, np.unique(order[1:][order[1:] == order[:-1]]))


def repeat_words(found: Words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a five-word run which the text has twice or more."""
    first, value = shingles(found, _WINDOW)
    full = np.bincount(found.text, minlength=n_texts)[found.text[first]] >= _WINDOW
    first, value = first[full], value[full]
    at = first[repeated(found.text[first], value)]
    step = np.zeros(len(found.text) + _WINDOW, np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, at + _WINDOW, -1)
    inside = np.cumsum(step)[:len(found.text)] > 0
    return np.bincount(found.text[inside], minlength=n_texts)


def line_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier line, for each text."""
    text, start, end = lines(texts)
    filled = np.r_[0, np.cumsum(~np.isin(texts.data, [32, 9, 10, 11, 12, 13]))]
    some = filled[end] > filled[start]
    text, start, end = text[some], start[some], end[some]
    key = span_hashes(texts.data, start, end) ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    total = np.bincount(text, minlength=len(texts))
    return total, total - np.bincount(text[first], minlength=len(texts))


def _measure(batches):
    for batch in batches:
        parts = [[np.zeros(0, np.int64)] for _ in COUNTS]
        for texts in slices(batch.column("text")):
            found = words(texts)
            size = found.end - found.start
            inside = np.cumsum(np.r_[0, texts.starts_char()])
            chars = inside[found.end] - inside[found.start] if len(size) else size
            n_lines, n_dup = line_counts(texts)
            for part, value in zip(parts, (
                    np.bincount(found.text, minlength=len(texts)),
                    np.bincount(found.text, chars, len(texts)).astype(np.int64),
                    texts.sums(_SYMBOL[texts.data]), n_lines, n_dup, repeat_words(found, len(texts)))):
                part.append(value)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "lang", "source")), *(pa.array(np.concatenate(p), pa.int64()) for p in parts)],
            ["id", "lang", "source", *COUNTS])


def _quartiles(sketch: str) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75)]


def _limits(groups: DataFrame) -> DataFrame:
    """Lowest and highest accepted ratio, from the sketches of ``groups``."""
    out = [c for c in groups.columns if c in ("lang", "source")]
    for name, least in MIN_SPREAD.items():
        low, high = _quartiles(name)
        slack = REACH * F.greatest(high - low, F.lit(least))
        enough = F.col("n") >= (MIN_GROUP if out else 1)
        out += [F.when(enough, low - slack).alias(f"{name}_low"), F.when(enough, high + slack).alias(f"{name}_high")]
    return groups.select(*out)


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated five-word runs.
    A null text has no words. Null languages and sources form groups of their own name, the
    empty string.
    """
    counts = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"),
                                F.coalesce(source_col, F.lit("")).alias("source"), F.col(text_col).alias("text"))
                    .mapInArrow(_measure, f"id {docs.schema[id_col].dataType.simpleString()}, lang string, "
                                          "source string, " + ", ".join(f"{c} long" for c in COUNTS)), "measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rated = counts.withColumns({
        "base_failed": failed,
        "symbol_rate": F.try_divide("n_symbols", "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
        "dup_line_rate": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_rate": F.try_divide("n_repeat_words", "n_words")})
    groups = stored(rated.where("NOT base_failed").groupBy("lang", "source")
                    .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c)
                                                    for c in MIN_SPREAD]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in MIN_SPREAD]]
    overall = _limits(groups.groupBy().agg(*merged)).first().asDict()
    names = list(overall)
    by_lang = _limits(groups.groupBy("lang").agg(*merged)).select("lang", *[F.col(c).alias(f"of_{c}") for c in names])
    limits = stored(_limits(groups).join(by_lang, "lang")
                    .select("lang", "source", *[F.coalesce(c, f"of_{c}", F.lit(overall[c]).cast("double")).alias(c)
                                                for c in names]), "limits")
    usual = F.lit(True)
    for name in MIN_SPREAD:
        usual &= F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return (rated.join(limits, ["lang", "source"], "left")
            .select(F.col("id").alias(id_col), *[c for c in COUNTS if c != "n_lines"], "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    return measure_quality(read_table(spark, data_dir, "documents"))
