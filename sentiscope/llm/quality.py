"""Text quality: random Fourier features of document statistics, ridge scores and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table, written
from .wordhash import NON_SPACE, runs

#: Random features, width of the Gaussian kernel in standard deviations of the statistics, and ridge penalty per row.
FEATURES, WIDTH, PENALTY = 128, 4.0, 1e-3
#: Steps in which scores are calibrated.
STEPS = 1000
#: Documents whose calibrated score is lower are predicted to be of low quality.
LEAST_SCORE = 0.7

#: Kind of each ASCII byte: 0 lower case, 1 upper case, 2 digit, 3 blank, 4 line end, 5 usual sentence marks, 6 others.
_KINDS = np.full(256, 6)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                                b".,;:'\"?-")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 0  # letters of other languages, for the most part
STATISTICS = 11


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Statistics of each text of a run: length, word length, and shares of kinds of characters and of word endings."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    kinds = _KINDS[data]
    counts = np.bincount(text * 7 + kinds, minlength=7 * n).reshape(n, 7)
    inside = NON_SPACE[data]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][size > 0] - 1  # a text's last word ends with the text
    last[ends] = inside[ends]
    words = np.maximum(1, np.bincount(text[last], minlength=n))
    marked = np.bincount(text[last & (kinds == 6)], minlength=n)
    stopped = np.bincount(text[last & (kinds == 5)], minlength=n)
    total = np.maximum(1, size)[:, None]
    return np.column_stack([np.log1p(size), np.log(total[:, 0] / words), np.sqrt(counts / total),
                            np.sqrt(marked / words), np.sqrt(stopped / words)])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in runs(batch.column("text")):
            values = statistics(data, offsets)
            yield pa.record_batch([batch.column("id").slice(at, len(values)), pa.FixedSizeListArray.from_arrays(
                values.ravel(), STATISTICS).cast(pa.list_(pa.float64()))], names=["id", "statistics"])


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics of each whole text, a small row for each document: id, statistics. A null counts as an empty text."""
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        _statistics, f"id {docs.schema[id_column].dataType.simpleString()}, statistics array<double>")


@dataclass
class QualityModel:
    """A fitted model; everything in it has a fixed size."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Ridge scores, ascending, and the calibrated scores that belong to them.
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, whose products approximate a Gaussian kernel, and a constant."""
        draw = np.random.default_rng(7)
        directions = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((statistics - self.mean) / self.spread @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_scores(statistics), self.steps, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), STATISTICS)


def _cells(model: QualityModel):
    """Sums of products of features, and of features with labels, over a partition."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch.column("statistics")))
            total += features.T @ np.column_stack([features, batch.column("label").to_numpy()])
        if total.any():
            yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})
    return each


def fit(labelled: DataFrame) -> QualityModel:
    """A model from rows of statistics and a label of 0 or 1.

    All rows take part: their features' normal equations are summed over each partition, then over the partitions, so
    the driver solves equations of a fixed size. Isotonic calibration works on the counts of labels in steps of the
    ridge score. Without labelled rows every score is 1; with one kind of label, all scores are that label.
    """
    sums = labelled.select(F.count(F.lit(1)), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                                for i in range(STATISTICS))).first()
    if not sums[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.ones(1))
    mean, spread = np.array(sums[1:]).reshape(2, STATISTICS)
    model = QualityModel(mean, np.maximum(spread, 1e-3), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    cells = labelled.mapInArrow(_cells(model), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for row in cells.collect():
        values[row.cell] = row.value
    equations = values.reshape(FEATURES + 1, FEATURES + 2)
    penalty = np.diag(np.r_[np.full(FEATURES, PENALTY * sums[0]), 1e-9])
    model.weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.clip(model.ridge_scores(_matrix(batch.column("statistics"))), -0.5, 1.5)
            yield pa.record_batch({"step": np.round(scores * STEPS).astype(np.int64), "label": batch.column("label")})

    counts = labelled.mapInArrow(steps, "step long, label double").groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("label")).orderBy("step").collect()
    model.steps, model.levels = isotonic(*np.array([(r.step / STEPS, r.label, r.n) for r in counts]).T)
    return model


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best ascending fit of labels to ascending scores, as the mean score and label of each level."""
    levels: list[list[float]] = []
    for score, label, weight in zip(scores, labels, weights):
        levels.append([score * weight, label * weight, weight])
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            last = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], last)]
    sums = np.array(levels)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def scored(statistics_of_texts: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of id and statistics with a score from 0 to 1, higher where a label of 1 is likelier."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "score": model.scores(_matrix(batch.column("statistics")))})

    return statistics_of_texts.mapInArrow(
        each, f"id {statistics_of_texts.schema['id'].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The documents whose score is high enough, as they are; null and empty texts are scored like any other."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in runs(batch.column(text_column)):
                part = batch.slice(at, len(offsets) - 1)
                yield part.filter(pa.array(model.scores(statistics(data, offsets)) >= LEAST_SCORE))

    return docs.mapInArrow(each, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to measure the model by."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_on_documents(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                     label_column: str = "quality") -> QualityModel:
    """A model from the statistics of the labelled documents that are not held out; only labels 0 and 1 count."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    return fit(measured.where(~held_out(F.col("id"))).join(known.where("label in (0, 1)"), "id"))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality") -> DataFrame:
    """A quality score for every document: doc_id, held_out, score, predicted.

    The model learns from the labelled documents that are not held out, and from their texts alone. Labels other than
    0 and 1 don't count. Null and empty texts have a score like any other; repeated rows each have their own, and rows
    without an id are scored too. Other columns are not read.
    """
    measured = written(text_statistics(docs, id_column, text_column), "statistics")
    return scored(measured, fit_on_documents(measured, labels, id_column, label_column)).select(
        F.col("id").alias(id_column), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    return quality_scores(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
