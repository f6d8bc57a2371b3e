"""Text quality by kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model.
Partitions sum its normal equations, so only sums of a fixed size reach the driver, however
many rows are labelled. Isotonic regression then turns raw scores into probabilities; it is
fitted on scores that each half of the labelled rows gets from the other half's model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.hashing import split_words
from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: Bytes whose share of a text is a statistic: lower case, upper case, digits, white space,
#: line ends, sentence marks, brackets and quotes, exclamation, separators, other symbols, non-ASCII.
BYTE_KINDS = (
    bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:?", b"()[]{}'\"", b"!", b"|/\\_-=+",
    b"#$%&*@^~`<>", bytes(range(128, 256)),
)
FEATURES = len(BYTE_KINDS) + 6
BINS = 400

_KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for _i, _kind in enumerate(BYTE_KINDS):
    _KIND[list(_kind)] = _i
_WORD = np.ones(256, bool)
_WORD[list(b" \t\n\r\x0b\x0c")] = False


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row per text: log size, byte shares, words' mean size, repeated words and lines, longest word."""
    out = np.zeros((len(texts), FEATURES))
    for row, text in zip(out, texts):
        data = np.frombuffer(text, np.uint8)
        row[0] = np.log1p(len(data))
        if not len(data):
            continue
        row[1 : len(BYTE_KINDS) + 1] = np.bincount(_KIND[data], minlength=len(BYTE_KINDS) + 1)[:-1] / len(data)
        starts, ends, words = split_words(data, _WORD)
        lines = text.split(b"\n")
        row[-5] = np.log1p(len(lines))
        row[-4] = 1 - len(set(lines)) / len(lines)
        if len(words):
            sizes = ends - starts
            row[-3] = np.log1p(sizes.mean())
            row[-2] = np.log1p(sizes.max())
            words.sort()
            row[-1] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    return out


def with_statistics(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with the binary column ``text_col`` replaced by ``stats``, an array of doubles."""
    keep = [c for c in rows.columns if c != text_col]
    schema = rows.select(*keep, F.array(F.lit(0.0)).alias("stats")).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics([t.as_py() or b"" for t in batch.column(text_col)])
            arrays = [batch.column(c) for c in keep]
            offsets = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * FEATURES)
            yield pa.record_batch([*arrays, pa.ListArray.from_arrays(offsets, pa.array(stats.ravel()))], [*keep, "stats"])

    return rows.select(*keep, text_col).mapInArrow(each, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score statistics; a few hundred kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray
    seed: int
    size: int
    width: float

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of the standardised statistics, with the statistics themselves and a constant."""
        rng = np.random.default_rng(self.seed)
        directions = rng.normal(0, 1 / self.width, (FEATURES, self.size))
        phases = rng.uniform(0, 2 * np.pi, self.size)
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / self.size) * np.cos(x @ directions + phases)
        return np.concatenate([waves, 0.1 * x, np.ones((len(x), 1))], axis=1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality."""
        return np.interp(self.features(stats) @ self.weights, self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The best non-decreasing fit to ``values``, by pooling neighbours that violate the order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            total = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _equation_sums(train: DataFrame, model: QualityModel) -> dict[int, np.ndarray]:
    """Per fold, the summed products of features with features and with the label."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("fold", "label"))
            features = model.features(_matrix(batch.column("stats")))
            for fold in np.unique(folds):
                own = features[folds == fold]
                both = np.concatenate([own, labels[folds == fold, None]], axis=1)
                sums[fold] = sums.get(fold, 0) + own.T @ both
        for fold, total in sums.items():
            cells = np.arange(total.size, dtype=np.int32)
            yield pa.record_batch([pa.array(np.full(total.size, fold, np.int32)), pa.array(cells), pa.array(total.ravel())], ["fold", "cell", "value"])

    cells = train.mapInArrow(each, "fold int, cell int, value double").groupBy("fold", "cell").agg(F.sum("value").alias("value"))
    width = model.size + FEATURES + 1
    sums: dict[int, np.ndarray] = {}
    for fold, cell, value in cells.collect():
        sums.setdefault(fold, np.zeros(width * (width + 1)))[cell] = value
    return {fold: total.reshape(width, width + 1) for fold, total in sums.items()}


def _solve(total: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(total[:, :-1] + ridge * np.eye(len(total)), total[:, -1])


def fit_quality(train: DataFrame, size: int = 160, width: float = 8.0, ridge: float = 0.05, seed: int = 11) -> QualityModel:
    """Fits the model on rows ``stats``, ``label`` (0.0 or 1.0) and ``fold`` (two values).

    All rows count. Without any row every score is 0.5; with one fold only, its own raw
    scores are calibrated.
    """
    each = [F.col("stats")[i] for i in range(FEATURES)]
    sums = train.select(F.count("*"), *(F.avg(c) for c in each), *(F.stddev_pop(c) for c in each)).first()
    if not sums[0]:
        zero, flat = np.zeros(FEATURES), np.full(2, 0.5)
        return QualityModel(zero, zero + 1, np.zeros(size + FEATURES + 1), np.array([0.0, 1.0]), flat, seed, size, width)
    mean, scale = np.array(sums[1 : FEATURES + 1]), np.maximum(np.array(sums[FEATURES + 1 :]), 1e-3)
    empty = np.zeros(0)
    model = QualityModel(mean, scale, empty, empty, empty, seed, size, width)
    folds = _equation_sums(train, model)
    whole = sum(folds.values())
    others = {fold: _solve(whole - total if len(folds) > 1 else whole, ridge) for fold, total in folds.items()}

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch.column("fold").to_numpy(zero_copy_only=False)
            features = model.features(_matrix(batch.column("stats")))
            raw = np.array([f @ others[k] for f, k in zip(features, fold)], float)
            yield pa.record_batch([pa.array(raw), batch.column("label")], ["raw", "label"])

    bins = F.floor(F.greatest(F.least("raw", F.lit(1.5)), F.lit(-0.5)) * (BINS / 2))
    points = train.mapInArrow(unseen, "raw double, label double").groupBy(bins.alias("bin"))
    points = points.agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin").collect()
    _, knots, means, counts = (np.array(x, float) for x in zip(*points))
    return QualityModel(mean, scale, _solve(whole, ridge), knots, isotonic(means, counts), seed, size, width)


def with_score(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``stats`` replaced by ``score``."""
    keep = [c for c in rows.columns if c != "stats"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column("stats"))) if len(batch) else []
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(scores, pa.float64())], [*keep, "score"])

    return rows.mapInArrow(each, rows.select(*keep, F.lit(0.0).alias("score")).schema)


def _remainder(id_col: Column) -> Column:
    """Splits ids into thirds: CRC-32 of the id's text, modulo 3."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3, F.lit(0)).cast("int")


def labelled(stats: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Training rows of ``fit_quality``: every usable label of an id that is not held out."""
    usable = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    fold = _remainder(F.col("id"))
    return stats.join(usable, "id").withColumn("fold", fold).where("fold != 1").select("stats", "label", "fold")


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) per document.

    A third of the ids is held out: their labels are never read. Null texts count as
    empty; ids that are missing from ``labels``, or have a null label, are only scored.
    """
    folder = new_run_folder(docs.sparkSession, "quality")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    stats = written(with_statistics(texts, "text"), f"{folder}/stats")
    train = written(labelled(stats, labels, id_col, label_col), f"{folder}/train")
    scored = with_score(stats, fit_quality(train))
    return scored.select(
        "id", (_remainder(F.col("id")) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``docs`` without those predicted to be of low quality, columns unchanged; no text is shuffled."""
    folder = new_run_folder(docs.sparkSession, "quality")
    text = F.col(text_col).cast("binary").alias("text")
    stats = written(with_statistics(docs.select(F.col(id_col).alias("id"), text), "text"), f"{folder}/stats")
    model = fit_quality(written(labelled(stats, labels, id_col, label_col), f"{folder}/train"))
    rows = with_statistics(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text), "text")
    return with_score(rows, model).where("score >= 0.5").select("row.*")
