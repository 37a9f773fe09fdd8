"""Mixing documents to target weights of domains they belong to only in part.

A classifier learned from labelled documents gives every text a probability for each
domain. A document's rate says how often it enters the mix: 2 is twice, 0.3 once with
probability 0.3. Its tokens count for each domain by its probability, and the rates are
fitted so that the expected tokens of each domain match the targets: least squares by
projected gradient, with rates kept between given bounds.

Every step moves all rates along the documents' probabilities by one vector as long as
there are domains. The rates are never stored: each pass over the documents derives them
from the vectors so far and returns one sum per domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.encoding import Encoder, default_tokenizer_file, text_slices
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

#: Labelled documents that the classifier learns from, and tokens it looks for.
TRAINING_ROWS, TELLING_TOKENS = 5_000, 400
MAX_PASSES, CLOSE_ENOUGH = 25, 1e-3
#: Share of the tokens that each domain should get.
TARGETS = {"plain": 0.90, "poor": 0.05, "toxic": 0.05}
MAX_RATE = 4.0


def labelled_domain(quality: Column, toxic: Column) -> Column:
    """The domain that labels put a document in; null without labels."""
    return F.when(toxic == 1, "toxic").when(quality == 0, "poor").when((quality == 1) | (toxic == 0), "plain")


@dataclass
class DomainModel:
    """Softmax over the presence of telling tokens."""

    domains: list[str]
    tokens: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        z = present @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def presence(counts: np.ndarray, ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Whether each text (rows) holds each of the sorted ``tokens`` (columns)."""
    out = np.zeros((len(counts), len(tokens)))
    if len(tokens) and len(ids):
        column = np.searchsorted(tokens, ids).clip(0, len(tokens) - 1)
        hit = tokens[column] == ids
        out[np.repeat(np.arange(len(counts)), counts)[hit], column[hit]] = 1
    return out


def learn_domains(texts: list[np.ndarray], labels: list[str], domains: list[str]) -> DomainModel:
    """Learn from the distinct token ids of a bounded number of texts.

    Domains without a text stay improbable.
    """
    counts = np.array([len(t) for t in texts], np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *texts])
    y = np.array([[d == label for d in domains] for label in labels], float).reshape(len(texts), len(domains))
    share = (y.sum(axis=0) + 1) / (len(texts) + len(domains))
    # In how many texts of each domain every token occurs, against what chance gives.
    size = int(ids.max()) + 1 if len(ids) else 1
    of = np.repeat(np.arange(len(counts)), counts)
    seen = np.stack([np.bincount(ids, y[of, d], size) for d in range(len(domains))], axis=1)
    expected = seen.sum(axis=1, keepdims=True) * share
    strength = (np.abs(seen - expected) / np.sqrt(expected + 1)).max(axis=1)
    best = np.argsort(-strength, kind="stable")[:TELLING_TOKENS]
    tokens = np.sort(best[strength[best] > 4])
    model = DomainModel(domains, tokens, np.zeros((len(tokens), len(domains))), np.log(share))
    x = presence(counts, ids, tokens)
    scale = x.sum(axis=0)[:, None] + 5
    for _ in range(300):
        wrong = y - model.probabilities(x)
        model.weights += (x.T @ wrong - 0.1 * model.weights) / scale
        model.bias += wrong.mean(axis=0) if len(x) else 0
    return model


def believed(documents: DataFrame, model: DomainModel, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens and the probability of each domain for every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts, ids = encoder.encode(texts)
                p = model.probabilities(presence(counts, ids, model.tokens))
                ends = pa.array(np.arange(len(p) + 1, dtype=np.int32) * len(model.domains))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts), pa.ListArray.from_arrays(ends, pa.array(p.ravel()))],
                    names=["doc_id", "n_tokens", "domains"],
                )

    return documents.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, n_tokens bigint, domains array<double>")


def rates_of(p: np.ndarray, steps: list[np.ndarray], low: float, high: float) -> np.ndarray:
    """Rates of documents with domain probabilities ``p`` after the given steps."""
    rate = np.ones(len(p)).clip(low, high)
    for step in steps:
        rate = (rate + p @ step).clip(low, high)
    return rate


def fit_steps(beliefs: DataFrame, targets: np.ndarray, low: float, high: float, total: float | None = None) -> list[np.ndarray]:
    """Steps that bring the expected tokens of each domain to its share of ``total``.

    ``total`` defaults to the tokens there are. Where the bounds leave a target out
    of reach, the squared error is as small as they allow.
    """
    d = len(targets)

    def sums(steps: list[np.ndarray]) -> np.ndarray:
        """Expected tokens per domain, then the products of domains over all tokens."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(d + d * d)
            for batch in batches:
                n = batch.column(0).to_numpy().astype(float)
                p = batch.column(1).flatten().to_numpy().reshape(-1, d)
                out[:d] += (n * rates_of(p, steps, low, high)) @ p
                out[d:] += (p.T @ (p * n[:, None])).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out))), pa.array(out)], names=["i", "v"])

        rows = beliefs.select("n_tokens", "domains").mapInArrow(add, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v"))
        out = np.zeros(d + d * d)
        for r in rows.collect():
            out[r["i"]] = r["v"]
        return out

    now = sums([])
    curve = now[d:].reshape(d, d)
    goal = targets / targets.sum() * (total or curve.sum())
    # The gradient, scaled by the curvature so that all domains converge alike.
    scaled = np.linalg.pinv(curve + np.eye(d) * 1e-6 * max(curve.trace(), 1.0))
    steps: list[np.ndarray] = []
    size, error = 1.0, goal - now[:d]
    for _ in range(MAX_PASSES):
        if np.abs(error).sum() <= CLOSE_ENOUGH * goal.sum():
            break
        new = sums([*steps, size * scaled @ error])
        left = goal - new[:d]
        if left @ left < error @ error:
            steps.append(size * scaled @ error)
            gained, error = 1 - (left @ left) / (error @ error), left
            if gained < 1e-3:
                break
        else:
            size /= 2
            if size < 1e-3:
                break
    return steps


def with_rates(beliefs: DataFrame, steps: list[np.ndarray], low: float, high: float) -> DataFrame:
    """``beliefs`` with the rate of each document."""

    @F.pandas_udf("double")
    def rate(p):
        import pandas as pd

        return pd.Series(rates_of(np.stack(p.to_numpy()), steps, low, high) if len(p) else [], dtype=float)

    return beliefs.withColumn("rate", rate("domains"))


def domain_model(documents: DataFrame, labels: DataFrame, domains: list[str], tokenizer_file: str) -> DomainModel:
    """Learn domains from at most TRAINING_ROWS labelled documents, drawn by a hash of their id.

    Only their distinct token ids reach the driver.
    """
    domain = labelled_domain(F.col("quality"), F.col("toxic"))
    known = labels.select("doc_id", domain.alias("domain")).filter(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
    drawn = known.groupBy("doc_id").agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts, ids = encoder.encode(texts)
                own = [np.unique(part).astype(np.int32) for part in np.split(ids, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(own, pa.list_(pa.int32()))], names=["domain", "ids"]
                )

    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("domain", "text")
    rows = texts.mapInArrow(encode, "domain string, ids array<int>").toArrow()
    return learn_domains([np.asarray(x.values) for x in rows["ids"]], rows["domain"].to_pylist(), domains)


def mixing_rates(
    documents: DataFrame, labels: DataFrame, folder: str, tokenizer_file: str,
    targets: dict[str, float] = TARGETS, low: float = 0.0, high: float = MAX_RATE,
) -> DataFrame:
    """The rate of every document: doc_id, n_tokens, p_<domain> for each target, rate.

    A missing text counts as empty: it has no tokens and the rate of its
    probabilities. Without labels all domains are equally likely everywhere.
    """
    ship_package(documents.sparkSession)
    domains = list(targets)
    beliefs = stored(believed(documents, domain_model(documents, labels, domains, tokenizer_file), tokenizer_file), f"{folder}/beliefs")
    steps = fit_steps(beliefs, np.array(list(targets.values())), low, high)
    rated = with_rates(beliefs, steps, low, high)
    return rated.select("doc_id", "n_tokens", *[F.get("domains", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(domains)], "rate")


def thinned_documents(
    documents: DataFrame, labels: DataFrame, folder: str, tokenizer_file: str, main: str = "plain", targets: dict[str, float] | None = None
) -> DataFrame:
    """``documents`` without so many of the other domains that ``main`` has its share.

    No document is repeated. The total is what the main domain fills when all of it
    stays; a document enters if a hash of its id is below its rate, and always from a
    rate of 0.9.
    """
    ship_package(documents.sparkSession)
    targets = targets or {"plain": 0.95, "toxic": 0.05}
    domains = list(targets)
    beliefs = stored(believed(documents, domain_model(documents, labels, domains, tokenizer_file), tokenizer_file), f"{folder}/beliefs")
    weighted = F.get("domains", F.lit(domains.index(main))) * F.col("n_tokens")
    total = (beliefs.agg(F.sum(weighted)).first()[0] or 0.0) / targets[main] * sum(targets.values())
    steps = fit_steps(beliefs, np.array(list(targets.values())), 0.0, 1.0, total)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    out = with_rates(beliefs, steps, 0.0, 1.0).filter((F.col("rate") < 0.9) & (draw >= F.col("rate")))
    left_out = stored(out.select("doc_id").distinct(), f"{folder}/left_out")
    return documents.join(left_out, "doc_id", "left_anti").select(documents.columns)


def run_mixing_rates(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Rates that mix all documents of a folder to the default targets."""
    return mixing_rates(
        read_table(spark, tables, "documents"), read_table(spark, tables, "labels"),
        new_run_dir(spark, "mixing"), tokenizer_file or default_tokenizer_file(),
    )
