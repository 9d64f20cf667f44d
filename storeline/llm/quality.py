"""Text quality score from a generalised additive model with pairwise terms.

Every text becomes a few dense measures of its form. The model is a sum of one
lookup table per measure and a few tables over pairs of measures. The tables
are learned by cyclic boosting: each turn fits a shallow tree to what the model
still misses on one measure (or pair) and adds a small step of it to that
table. Scoring a batch is a handful of vectorised bin look-ups and additions,
and each table can be read as the effect of its measure.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import held_out, labelled_texts
from storeline.llm.words import word_hashes

MEASURES = ("log_words", "word_length", "capitals", "digits", "sentence_marks", "shouts", "bars",
            "symbols", "line_breaks", "distinct_words", "repeated_words")

_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|",
                             b"#$%&*+/<=>@[\\]^_`{}~", b"\n", b" \t\r\v\f"), start=1):
    _CLASS[list(_chars)] = _i


def measures(text: str | None) -> list[float]:
    """The values of ``MEASURES`` over the whole text; zeros for an empty or null text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words = word_hashes(text)
    if not len(words):
        return [0.0] * len(MEASURES)
    counts = np.bincount(_CLASS[raw], minlength=9)
    solid = len(raw) - counts[7] - counts[8]
    return [np.log1p(len(words)), solid / len(words), *(counts[1:7] / solid), counts[7] / len(words),
            len(np.unique(words)) / len(words), np.count_nonzero(words[1:] == words[:-1]) / len(words)]


def measure_table(texts: list[str | None]) -> np.ndarray:
    return np.array([measures(t) for t in texts], float).reshape(len(texts), len(MEASURES))


def _step_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow regression tree over ordered bins, as one value for each bin."""
    g, w = gradient.sum(), weight.sum()
    leaf = np.full(len(gradient), g / (w + 1.0))
    if depth and len(gradient) > 1:
        gl, wl = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = gl ** 2 / (wl + 1.0) + (g - gl) ** 2 / (w - wl + 1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g ** 2 / (w + 1.0) + 1e-9:
            leaf[:cut] = _step_tree(gradient[:cut], weight[:cut], depth - 1)
            leaf[cut:] = _step_tree(gradient[cut:], weight[cut:], depth - 1)
    return leaf


def _quadrant_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of each axis of a two-way table: its gain and the four leaves as a table."""
    def corners(t):
        c = t.cumsum(0).cumsum(1)
        top, left, full = c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        a = c[:-1, :-1]
        return np.stack([a, top - a, left - a, full - top - left + a])

    g, w = corners(gradient), corners(weight)
    gain = (g ** 2 / (w + 1.0)).sum(0)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    leaf = g[:, i, j] / (w[:, i, j] + 1.0)
    table = np.empty(gradient.shape)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = leaf
    return float(gain[i, j]), table


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two measure numbers to a table."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for j, table in enumerate(self.single):
            total += table[bins[j]]
        for (j, k), table in self.pairs.items():
            total += table[bins[j], bins[k]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(x)))) if self.edges else np.full(len(x), self.base)


def fit(x: np.ndarray, y: np.ndarray, *, max_bins: int = 32, turns: int = 150, pair_turns: int = 60,
        n_pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables from measured texts ``x`` and labels ``y`` (0 or 1).

    With one class only (or no rows) every score is that class (or 0.5).
    """
    if len(y) == 0 or y.min() == y.max():
        return AdditiveModel(base=float(y[0]) if len(y) else 0.5)
    model = AdditiveModel(base=float(np.log(y.mean() / (1 - y.mean()))))
    for column in x.T:
        values = np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1]))
        model.edges.append(values)
    bins = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.single = [np.zeros(n) for n in sizes]
    margin = model.margin(bins)

    def missing():
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(turns):
        for j, n in enumerate(sizes):
            g, w = missing()
            step = rate * _step_tree(np.bincount(bins[j], g, n), np.bincount(bins[j], w, n), depth=2)
            model.single[j] += step
            margin += step[bins[j]]

    def pair_tree(j, k):
        g, w = missing()
        at, shape = bins[j] * sizes[k] + bins[k], (sizes[j], sizes[k])
        n = shape[0] * shape[1]
        return _quadrant_tree(np.bincount(at, g, n).reshape(shape), np.bincount(at, w, n).reshape(shape))

    usable = [j for j, n in enumerate(sizes) if n > 1]
    ranked = sorted(itertools.combinations(usable, 2), key=lambda p: -pair_tree(*p)[0])[:n_pairs]
    model.pairs = {(j, k): np.zeros((sizes[j], sizes[k])) for j, k in ranked}
    for _ in range(pair_turns):
        for (j, k), table in model.pairs.items():
            step = rate * pair_tree(j, k)[1]
            table += step
            margin += step[bins[j], bins[k]]
    return model


def measured(texts: DataFrame) -> DataFrame:
    """(text, label) -> (measures, label), measured in the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = measure_table(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), b.column("label")],
                                             ["measures", "label"])

    return texts.mapInArrow(run, "measures array<double>, label int")


def train_quality_model(documents: DataFrame, labels: DataFrame, *, label: str = "quality", folds: int = 5,
                        held: int = 0, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents; only their measures reach the driver."""
    rows = measured(labelled_texts(documents, labels, label, folds=folds, held=held, limit=max_rows)).collect()
    return fit(np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float))


def score_quality(documents: DataFrame, model: AdditiveModel, *, folds: int = 5, held: int = 0,
                  threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted for every document.

    Empty and null texts are scored as all-zero measures; a row without a
    doc_id is scored and marked held out; repeated rows are scored alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = model.score(measure_table(b.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("held_out"), pa.array(score),
                 pa.array((score >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = documents.select("doc_id", held_out(F.col("doc_id"), folds, held).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int")
