"""Text quality as a generalised additive model with pairwise interactions.

A text is measured by a few rates, such as the share of capitals or of repeated words. Each measure, and each of
the best pairs of measures, has a lookup table over its bins. Boosting visits the tables in turn and lets a
shallow tree, one split for a measure and one for each side of a pair, correct a little of the remaining error.
So a score is a sum of table entries that can be read one by one, and scoring is a few vectorised additions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bytewords import HASHED_RUN, text_slices, word_hashes
from rivulet.llm.logistic import sigmoid

MEASURES = (
    "log_words", "letters_per_word", "capitals", "digits", "marks", "symbols", "bars", "exclamations",
    "repeated_words", "distinct_words", "spaces", "line_ends", "non_ascii",
)
BINS = 24


def measures(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each whole text; null and empty texts have zeros."""
    classes = {
        "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b".,;:'\"()-?",
        "symbols": b"#$%&*+<=>@[\\]^_`{}~/", "bars": b"|", "exclamations": b"!", "spaces": b" \t", "line_ends": b"\r\n",
    }
    kind = np.zeros((len(classes) + 1, 256), bool)
    for i, members in enumerate(classes.values()):
        kind[i, np.frombuffer(members, np.uint8)] = True
    kind[-1, 128:] = True
    parts = []
    for _, data, offsets in text_slices(column, HASHED_RUN):
        size = np.maximum(1, np.diff(offsets))
        words, first = word_hashes(data, offsets)
        count = np.diff(first)
        table = np.zeros((len(offsets) - 1, len(MEASURES)))
        table[:, 0] = np.log1p(count)
        table[:, 1] = np.diff(offsets) / np.maximum(1, count)
        owner = np.repeat(np.arange(len(count)), count)
        same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        repeated = np.bincount(owner[1:][same], minlength=len(count))
        order = np.lexsort((words, owner))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (owner[1:] != owner[:-1])
        distinct = np.bincount(owner[new], minlength=len(count))
        for name, values in zip([*classes, "non_ascii"], kind):
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum(values[data], out=sums[1:])
            table[:, MEASURES.index(name)] = (sums[offsets[1:]] - sums[offsets[:-1]]) / size
        table[:, MEASURES.index("repeated_words")] = repeated / np.maximum(1, count)
        table[:, MEASURES.index("distinct_words")] = distinct / np.maximum(1, count)
        parts.append(table)
    return np.vstack(parts) if parts else np.zeros((0, len(MEASURES)))


@dataclass(frozen=True)
class QualityModel:
    """Bin borders of each measure, a table for each measure and for each chosen pair, and the base score."""

    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = _binned(rows, self.borders)
        total = np.full(len(rows), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return sigmoid(total)


def _binned(rows: np.ndarray, borders: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(b, rows[:, k], "right") for k, b in enumerate(borders)], axis=1)


def _best_split(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The one-split tree over ordered bins that reduces the loss most: its gain and its value for each bin."""
    left_slope, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right_slope, right_weight = slope.sum() - left_slope, weight.sum() - left_weight
    gain = left_slope**2 / (left_weight + 1) + right_slope**2 / (right_weight + 1)
    at = int(gain.argmax())
    values = np.full(len(slope), right_slope[at] / (right_weight[at] + 1))
    values[: at + 1] = left_slope[at] / (left_weight[at] + 1)
    return float(gain[at]), values


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that splits the first measure once and then each side once by the second."""
    best, values = -1.0, np.zeros_like(slope)
    for cut in range(4, len(slope), 4):
        low = _best_split(slope[:cut].sum(0), weight[:cut].sum(0))
        high = _best_split(slope[cut:].sum(0), weight[cut:].sum(0))
        if low[0] + high[0] > best:
            best = low[0] + high[0]
            values = np.vstack([np.tile(low[1], (cut, 1)), np.tile(high[1], (len(slope) - cut, 1))])
    return best, values


def fit_quality(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 5) -> QualityModel:
    """Boost the tables on measured texts and their 0/1 labels; first single measures, then the best pairs."""
    count, size = rows.shape
    borders = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if count else np.zeros(0) for k in range(size)]
    bins = _binned(rows, borders)
    mean = (labels.sum() + 1) / (count + 2)
    base = float(np.log(mean / (1 - mean)))
    tables = [np.zeros(BINS) for _ in range(size)]
    total = np.full(count, base)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        chance = sigmoid(total)
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds if count else 0):
        for k in range(size):
            slope, weight = gradient()
            _, values = _best_split(np.bincount(bins[:, k], slope, BINS), np.bincount(bins[:, k], weight, BINS))
            tables[k] += rate * values
            total += rate * values[bins[:, k]]

    def pair_sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        cell = bins[:, a] * BINS + bins[:, b]
        return tuple(np.bincount(cell, v, BINS * BINS).reshape(BINS, BINS) for v in gradient())

    ranked = sorted(combinations(range(size), 2), key=lambda p: -_pair_tree(*pair_sums(*p))[0]) if count else []
    chosen = ranked[:pairs]
    pair_tables = [np.zeros((BINS, BINS)) for _ in chosen]
    for _ in range(rounds // 3):
        for (a, b), table in zip(chosen, pair_tables):
            _, values = _pair_tree(*pair_sums(a, b))
            table += rate * values
            total += rate * values[bins[:, a], bins[:, b]]
    return QualityModel(borders, tables, chosen, pair_tables, base)


def train_quality(labelled: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn from ``labelled`` (text, quality 0 or 1), at most ``max_rows`` of its different texts.

    Which texts these are depends on their content alone. Only their measures reach the driver. Rows without
    a text or label are left out; with none left, every text scores 0.5.
    """
    usable = labelled.select("text", F.col("quality").cast("int").alias("quality")).where("text is not null and quality in (0, 1)")
    usable = usable.groupBy(F.xxhash64("text").alias("order")).agg(F.min("text").alias("text"), F.min("quality").alias("quality"))
    count = usable.count()
    if count > max_rows:
        usable = usable.where(F.col("order") < int((2 * max_rows / count - 1) * (1 << 63)))

    def measure(batches):
        for batch in batches:
            rows = measures(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)], names=["row", "quality"])

    rows = usable.select("text", "quality").mapInArrow(measure, "row array<double>, quality int").collect()
    features = np.array([r.row for r in rows]).reshape(len(rows), len(MEASURES))
    return fit_quality(features, np.array([r.quality for r in rows], np.float64))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) to the rows of ``docs``, from whole texts.

    A null text counts as empty. Columns of these names are replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measures(texts)))

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
