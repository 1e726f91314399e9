"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Every text becomes eleven transformed statistics (length, word length, shares of capitals,
digits and marks, variety of words, ...). Each class is a normal distribution of them. Its
mean and covariance come from sums over all labelled training documents, and the covariance
is shrunk towards a diagonal one, so that few or similar documents still give a proper
density. The score is the probability of label 1 by the difference of the log densities,
computed with one Cholesky factor for each class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.storage import stored
from climatlas.llm.text import mix, slices, words
from climatlas.sources.tables import read_table

STATISTICS = ["length", "word_length", "variety", "capitals", "digits", "stops", "marks", "symbols", "lines", "spaces",
              "other"]
#: Share of the diagonal in each class's covariance, and variance added to every statistic.
SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-3


def _flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_CLASSES = {"capitals": _flags(bytes(range(65, 91))), "digits": _flags(b"0123456789"), "stops": _flags(b".,;:"),
            "marks": _flags(b"!?\"'()-"), "symbols": _flags(b"#*$%&|<>@=_/\\+~^[]{}"), "lines": _flags(b"\n"),
            "spaces": _flags(b" \t")}


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; square roots spread out small shares."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for texts in slices(column):
        found = words(texts)
        n_bytes = np.maximum(np.diff(texts.offsets), 1)
        n_words = np.bincount(found.text, minlength=len(texts))
        key, first = np.unique(found.hash ^ mix(found.text.astype(np.uint64)), return_index=True)
        distinct = np.bincount(found.text[first], minlength=len(texts))
        chars = texts.sums(texts.starts_char())
        share = {name: np.sqrt(texts.sums(flags[texts.data]) / n_bytes) for name, flags in _CLASSES.items()}
        share |= {"length": np.log1p(n_words) / 4, "word_length": np.log1p(chars / np.maximum(n_words, 1)),
                  # Distinct words grow with less than the length; Herdan's ratio allows for it.
                  "variety": np.log1p(distinct) / np.log1p(np.maximum(n_words, 1)),
                  "other": np.sqrt(1 - chars / n_bytes * (n_bytes > 1))}
        parts.append(np.stack([share[c] for c in STATISTICS], axis=1))
    return np.concatenate(parts)


def _measure(batches):
    for batch in batches:
        values = text_statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(v) for v in values.T)], ["id", *STATISTICS])


@dataclass
class Discriminant:
    """Log prior, mean, inverse Cholesky factor and log determinant of each class."""

    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = []
        for prior, mean, factor, log_det in self.classes:
            distance = ((x - mean) @ factor.T) ** 2
            density.append(prior - 0.5 * (distance.sum(axis=1) + log_det))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(training: DataFrame) -> Discriminant | float:
    """The discriminant of ``training(label, *STATISTICS)``, from one pass of sums.

    Without rows of both classes there is nothing to tell apart: the smoothed share of label
    1 is returned instead.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(STATISTICS)],
            *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs]]
    rows = {r["label"]: r for r in training.where("label IN (0, 1)").groupBy("label").agg(*sums).collect()}
    total = sum(r["n"] for r in rows.values())
    if len(rows) < 2:
        return ((rows[1]["n"] if 1 in rows else 0) + 1) / (total + 2)
    classes = []
    for label in (0, 1):
        r = rows[label]
        mean = np.array([r[f"s{i}"] for i in range(d)]) / r["n"]
        cov = np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / r["n"] - mean[i] * mean[j]
        cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov)) + LEAST_VARIANCE * np.eye(d)
        factor = np.linalg.cholesky(cov)
        classes.append((float(np.log(r["n"] / total)), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return Discriminant(classes)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Labels of documents with ``crc32(doc_id) mod 3 = 1`` are held out: they are never learnt
    from, and measure the classifier. Null labels teach nothing. A null text is an empty one
    and gets a score as well.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    measured = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                      .mapInArrow(_measure, f"id {id_type}, " + ", ".join(f"{c} double" for c in STATISTICS)), "statistics")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    model = fit(measured.where(~held_out).join(known, "id"))

    def score(batches):
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in STATISTICS], axis=1)
            value = model.scores(x) if isinstance(model, Discriminant) else np.full(len(x), model)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(value)],
                                             ["id", "held_out", "score"])

    return (measured.withColumn("held_out", held_out).mapInArrow(score, f"id {id_type}, held_out boolean, score double")
            .select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
