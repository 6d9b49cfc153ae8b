"""Score documents by quality with a Bradley-Terry model of preferences.

Of a good and a poor labelled document the good one is preferred.  The model gives each
document a strength, linear in the make-up of its text, and fits it by logistic loss on
the differences of such pairs.  Documents below a quantile of all strengths are poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrays import pieces, rows_of, text_slices, utf8_bytes
from cohortlens.llm.graph import written
from cohortlens.sources.tables import read_table

#: Kinds of characters whose shares describe a text; the last holds all others.
CHARACTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"|", b"#$%&*", b"<>{}[]=/\\_~^", b";:'\"()-+@")
N_FEATURES = len(CHARACTERS) + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of character kinds, length, word length, repeated lines and emptiness, a row per text."""
    data, starts = utf8_bytes(texts)
    size = np.diff(starts)
    counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(starts[:-1], starts[1:])]).reshape(-1, 256)
    kinds = np.stack([counts[:, list(k)].sum(axis=1) for k in CHARACTERS], axis=1)
    share = np.sqrt(kinds / np.maximum(size, 1)[:, None])
    lines, line, at = pieces(pc.split_pattern(texts, "\n"))
    keys = np.unique(rows_of(at) * max(1, len(lines)) + line)
    n = np.diff(at)
    again = 1 - np.bincount(keys // max(1, len(lines)), minlength=len(texts)) / np.maximum(n, 1)
    again[n == 0] = 0
    gaps = kinds[:, 2] + kinds[:, 3] + 1
    more = [np.log1p(size) / 10, np.minimum(size / gaps, 30) / 10, again, size == 0, size < 300]
    return np.column_stack([share, *more]).astype(np.float64)


def fit_strengths(features: np.ndarray, good: np.ndarray, pairs: int = 100_000, steps: int = 30, decay: float = 1e-3) -> np.ndarray:
    """Weights that make good documents win against poor ones; zeros when there are none of either."""
    left, right = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(features.shape[1])
    if not len(left) or not len(right):
        return weights
    draw = np.random.default_rng(0)
    difference = features[draw.choice(left, pairs)] - features[draw.choice(right, pairs)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - p) / pairs - decay * weights
        bend = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + decay * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def score_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    cut: float = 0.3, labelled_rows: int = 50_000,
) -> DataFrame:
    """(id, score, predicted) of every document; ``predicted`` is 1 from a score of ``cut``.

    ``labels`` has the id and 1 for good or 0 for poor; null labels are passed over.
    About ``labelled_rows`` of them, picked by a hash of the id, train the model.  The
    share of poor ones among them is the quantile of all documents' strengths at which the
    score is ``cut``.  Null texts count as empty.  Without labels every score is ``cut``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, text_features(texts).T)], ["id", *names])

    names = [f"f{k}" for k in range(N_FEATURES)]
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    described = written(spark, texts.mapInArrow(describe, f"id {kind}, " + ", ".join(f"{c} double" for c in names)), "text-features")

    known = labels.select(labels[id_column].alias("id"), labels[label_column].alias("label")).where("label is not null")
    some = known.where(F.pmod(F.xxhash64(F.lit("labelled"), "id"), F.lit(max(1, known.count()))) < labelled_rows)
    sample = described.join(some, "id").toPandas()
    good = sample["label"].to_numpy() == 1
    weights = fit_strengths(sample[names].to_numpy(float), good)
    strength = reduce(Column.__add__, (F.col(c) * float(w) for c, w in zip(names, weights)))
    scored = described.select("id", strength.alias("strength"))
    poor = float(1 - good.mean()) if len(good) else 0.0
    limit = scored.agg(F.percentile_approx("strength", poor, 100_000)).first()[0] or 0.0
    score = 1 / (1 + F.exp(F.lit(limit) - F.col("strength")) * ((1 - cut) / cut))
    score = F.when(F.col("strength") >= limit, F.greatest(score, F.lit(cut))).otherwise(score)
    return scored.select(F.col("id").alias(id_column), score.alias("score"), (score >= cut).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents, told by their id, never trains the model."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scores = score_quality(spark, read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
