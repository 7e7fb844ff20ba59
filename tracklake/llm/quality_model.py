"""Text quality as a sparse ensemble of rules.

Small boosted trees are grown on text statistics, and every path from a root
is taken as a rule: a conjunction of thresholds.  A logistic regression with
an L1 penalty then weighs the rules and drops most of them.  What remains is
compiled into one Spark column expression over the statistics, which is how
documents are scored; no model object travels to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import map_texts
from tracklake.llm.quality_rules import repeated_words

STATISTICS = (
    "words", "mean_length", "distinct", "repeated", "upper", "digits", "stops", "exclamations", "symbols", "bars",
    "lines", "repeated_lines", "words_per_line", "top_word", "wide", "short_words", "shouted",
)
MEASURES = ", ".join(f"{s} double" for s in STATISTICS)
# Most labelled rows that the rules are fitted on, chosen by a hash.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS = 40, 3, 32
PENALTY = 5e-4


def _statistics(texts: list[bytes]) -> list[list[float]]:
    rows = []
    for text in texts:
        words = text.split()
        n = len(words) or 1
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        letters = int(counts[65:91].sum() + counts[97:123].sum()) or 1
        lines = [x for x in text.split(b"\n") if x.strip()]
        numbers: dict[bytes, int] = {}
        for w in words:
            numbers[w] = numbers.get(w, 0) + 1
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows.append(
            (
                len(words), lengths.sum() / n, len(numbers) / n, repeated_words(words) / n, counts[65:91].sum() / letters,
                counts[48:58].sum() / n, (counts[44] + counts[46]) / n, counts[33] / n, counts[list(b"#*$%&<>")].sum() / n,
                counts[124] / n, len(lines), (len(lines) - len(set(lines))) / (len(lines) or 1), n / (len(lines) or 1),
                max(numbers.values(), default=0) / n, counts[128:].sum() / (len(text) or 1), (lengths <= 3).sum() / n,
                sum(map(bytes.isupper, words)) / n,
            )
        )
    return [[float(x) for x in column] for column in zip(*rows)]


@dataclass(frozen=True)
class Rules:
    """Weighted rules; a rule is a tuple of (statistic, is_above, threshold)."""

    bias: float
    weights: dict[tuple, float]

    def score(self) -> Column:
        """Probability of good quality, as an expression over the statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            met = F.lit(True)
            for name, above, limit in rule:
                met = met & ((F.col(name) > limit) if above else (F.col(name) <= limit))
            total = total + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Grow one tree; return its paths as (column, is_above, bin) and its output."""
    output = np.zeros(len(slope))
    paths, nodes = [], [((), np.arange(len(slope)))]
    while nodes:
        path, rows = nodes.pop()
        g, h = slope[rows], curve[rows]
        best = (1e-6, None, None)
        if len(path) < DEPTH and len(rows) >= 20:
            for c in range(binned.shape[1]):
                left_g = np.cumsum(np.bincount(binned[rows, c], g, BINS))[:-1]
                left_h = np.cumsum(np.bincount(binned[rows, c], h, BINS))[:-1]
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (gain[at], c, at)
        if best[1] is None:
            output[rows] = -g.sum() / (h.sum() + 1)
            continue
        _, c, at = best
        above = binned[rows, c] > at
        for side in (False, True):
            step = path + ((c, side, at),)
            paths.append(step)
            nodes.append((step, rows[above == side]))
    return paths, output


def fit(values: np.ndarray, labels: np.ndarray) -> Rules:
    """Fit rules on statistics (rows by STATISTICS) and 0/1 labels.

    Without rows of both labels the score is constant: their smoothed share.
    """
    good = float(labels.sum())
    bias = float(np.log((good + 0.5) / (len(labels) - good + 0.5)))
    if good in (0, len(labels)):
        return Rules(bias, {})
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    binned = np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T)], axis=1)
    total, found = np.full(len(labels), bias), {}
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        paths, output = _grow(binned, p - labels, p * (1 - p))
        total += 0.3 * output
        found |= dict.fromkeys(tuple(sorted(p)) for p in paths)
    rules = list(found)
    met = np.ones((len(labels), len(rules)), np.float32)
    for i, rule in enumerate(rules):
        for c, above, at in rule:
            met[:, i] *= (binned[:, c] > at) == above
    weights, bias = _lasso(met, labels.astype(np.float32), bias)
    # Rows in bins up to ``at`` are those not above its upper edge.
    told = {
        tuple((STATISTICS[c], above, float(edges[c][at])) for c, above, at in rule): float(w)
        for rule, w in zip(rules, weights)
        if w
    }
    return Rules(bias, told)


def _lasso(met: np.ndarray, labels: np.ndarray, bias: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """L1-penalised logistic regression by accelerated proximal gradient."""
    n, size = met.shape
    vector = np.ones(size + 1, np.float32)
    for _ in range(12):
        up = met.T @ (met @ vector[:-1] + vector[-1])
        vector = np.append(up, (met @ vector[:-1]).sum() + n * vector[-1]).astype(np.float32)
        norm = np.linalg.norm(vector)
        vector /= norm
    rate = 4 * n / (1.1 * norm)
    weights = ahead = np.append(np.zeros(size), bias)
    speed = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(met @ ahead[:-1].astype(np.float32) + ahead[-1]))) - labels
        moved = ahead - rate / n * np.append(met.T @ error.astype(np.float32), error.sum())
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * PENALTY, 0)
        faster = (1 + (1 + 4 * speed**2) ** 0.5) / 2
        ahead = moved + (speed - 1) / faster * (moved - weights)
        weights, speed = moved, faster
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Rules:
    """Fit rules on documents that have a label.

    At most ``sample_rows`` labels are used, those with the smallest hashes of
    their id; rows without a label or id don't count.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    known = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows)
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(known), "_id")
    measured = map_texts(chosen, "_text", ["_id", "_label"], MEASURES, _statistics)
    sample = measured.orderBy("_id", "_label").toPandas()
    return fit(sample[list(STATISTICS)].to_numpy(float).reshape(-1, len(STATISTICS)), sample["_label"].to_numpy(float))


def score_texts(docs: DataFrame, rules: Rules, text: str = "text", score: str = "score") -> DataFrame:
    """Add a text's probability of good quality to every row.

    All columns are kept, and may have any names; one named like ``score`` is
    replaced.  Null and empty texts are
    scored by statistics that are all zero.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != score.lower()]
    rows = docs.select(F.struct(*others).alias("_row"), F.col(text).alias("_text"))
    measured = map_texts(rows, "_text", ["_row"], MEASURES, _statistics)
    return measured.select("_row", rules.score().alias("_score")).select("_row.*", F.col("_score").alias(score))
