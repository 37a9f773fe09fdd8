"""Quality classifier: a generalised additive model with pairwise interactions.

The score of a text is a sum of looked-up numbers: one table per feature, indexed by
the feature's bin, and one per chosen pair of features, indexed by both bins. The tables
are learned by cyclic boosting: in turn for each feature, a shallow tree on its bins is
fitted to what the model still gets wrong and a fraction of it is added to the table.
Pairs whose combination explains most of the remaining error get tables in the same
way afterwards. Scoring is a few vectorised look-ups and additions.

Features are computed inside Spark from whole texts. The model is learned from at most
``TRAINING_ROWS`` labelled documents, drawn by a hash of their id; only their features
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.expressions import pieces_of
from logtally.sources.tables import read_table

TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1
#: Weight of "no effect" in every leaf, in rows.
CAUTION = 5.0


def features(text: Column) -> dict[str, Column]:
    """Numbers that describe the writing of a text, null or not."""
    text = F.coalesce(text, F.lit(""))
    words = pieces_of(text, r"\s+")
    n = F.greatest(F.size(words), F.lit(1))
    length = F.greatest(F.char_length(text), F.lit(1))

    def per(pattern: str, whole: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / whole

    return {
        "log_words": F.log1p(F.size(words)),
        "characters_per_word": length / n,
        "different_words": F.size(F.array_distinct(words)) / n,
        "short_words": per(r"(?<!\S)\p{L}{1,3}(?!\S)", n),
        "bare_signs": per(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", n),
        "capitals": per(r"\p{Lu}", length),
        "digits": per(r"\p{Nd}", length),
        "sentence_signs": per(r"[.,;:!?]", length),
        "symbols": per(r"[\p{S}\p{P}&&[^.,;:!?]]", length),
    }


@dataclass
class AdditiveModel:
    """Log odds = base + a table entry per feature + one per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        odds = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            odds += table[np.searchsorted(self.edges[j], x[:, j])]
        for (i, j), table in self.pair_tables.items():
            odds += table[np.searchsorted(self.pair_edges[i], x[:, i]), np.searchsorted(self.pair_edges[j], x[:, j])]
        return 1 / (1 + np.exp(-odds))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + CAUTION)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + CAUTION)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values of a shallow tree over ordered bins with gradient and curvature sums."""
    parts = [(0, len(g))]
    for _ in range(leaves - 1):
        best = (1e-9, None, 0)
        for a, b in parts:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            if len(left_g):
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
                k = int(np.argmax(gains))
                if gains[k] > best[0]:
                    best = (gains[k], (a, b), a + k + 1)
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = _leaf(g[a:b].sum(), h[a:b].sum())
    return out


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quadrants: its gain, and its values."""
    cg, ch = (np.pad(m, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for m in (g, h))
    quadrants = [
        [c[1:-1, 1:-1], c[1:-1, -1:] - c[1:-1, 1:-1], c[-1:, 1:-1] - c[1:-1, 1:-1],
         c[-1, -1] - c[1:-1, -1:] - c[-1:, 1:-1] + c[1:-1, 1:-1]]
        for c in (cg, ch)
    ]
    gains = sum(_gain(a, b) for a, b in zip(*quadrants))
    if not gains.size:
        return 0.0, np.zeros_like(g)
    r, c = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = [_leaf(a[r, c], b[r, c]) for a, b in zip(*quadrants)]
    out = np.empty_like(g)
    out[: r + 1, : c + 1], out[: r + 1, c + 1 :], out[r + 1 :, : c + 1], out[r + 1 :, c + 1 :] = values
    return float(gains[r, c]), out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables. Without rows every score is 0.5; with one label only, near it."""
    d = x.shape[1]
    edges, coarse = [_edges(x[:, j], BINS) for j in range(d)], [_edges(x[:, j], PAIR_BINS) for j in range(d)]
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    if not len(y):
        return model
    bins = [np.searchsorted(edges[j], x[:, j]) for j in range(d)]
    odds = np.full(len(y), base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j in range(d):
            g, h = errors()
            size = len(model.tables[j])
            step = RATE * _tree(np.bincount(bins[j], g, size), np.bincount(bins[j], h, size))
            model.tables[j] += step
            odds += step[bins[j]]

    low = [np.searchsorted(coarse[j], x[:, j]) for j in range(d)]
    shape = {(i, j): (len(coarse[i]) + 1, len(coarse[j]) + 1) for i, j in combinations(range(d), 2)}

    def grid(pair: tuple[int, int], values: np.ndarray) -> np.ndarray:
        rows, columns = shape[pair]
        return np.bincount(low[pair[0]] * columns + low[pair[1]], values, rows * columns).reshape(rows, columns)

    g, h = errors()
    chosen = sorted(shape, key=lambda p: -_cross(grid(p, g), grid(p, h))[0])[:PAIRS]
    model.pair_tables = {p: np.zeros(shape[p]) for p in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            g, h = errors()
            step = RATE * _cross(grid(pair, g), grid(pair, h))[1]
            model.pair_tables[pair] += step
            odds += step[low[pair[0]], low[pair[1]]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the model on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from documents whose label ``quality`` is known and that are not held out.

    Of repeated labels for an id, the lowest counts.
    """
    usable = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = (
        usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most ``rows`` pairs of numbers.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    table = texts.select("quality", *[c.alias(n) for n, c in features(F.col("text")).items()]).toPandas()
    return fit(table.drop(columns="quality").to_numpy(float), table["quality"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability that the text is of good quality."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack([c.to_numpy(float) for c in columns])))

    return score(*features(text).values())


def scored_documents(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document.

    A missing text is scored as an empty one.
    """
    ship_package(documents.sparkSession)
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """The documents that score at least 0.5, unchanged."""
    ship_package(documents.sparkSession)
    return documents.filter(quality_score(model, F.col("text")) >= 0.5)


def run_scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents of a folder, learned from its labels."""
    documents = read_table(spark, tables, "documents")
    return scored_documents(documents, learn_quality(documents, read_table(spark, tables, "labels")))
