"""Quality classifier by co-training a content view and a metadata view of each document.

Two logistic models see different things: one the counts of a document's text, the other only its
source, language and declared length. Over several rounds each labels the unlabelled documents it is
surest of for the other. Labelled documents that neither learnt from calibrate both views,
and their calibrated log-odds add up to the score of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common
from tagwatch.llm.quality_rules import measure
from tagwatch.llm.toxicity import held_out

# Labelled and unlabelled documents that the models are fitted on at most, chosen by a hash of their id.
SAMPLE = 20_000
ROUNDS = 5
# Share of the unlabelled sample that each view may label for the other in a round, and the surety it needs.
SHARED, SURE = 0.1, 0.95
CATEGORIES = 32

CONTENT = {
    "length": "ln(1 + n_words)", "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "least(n_symbols / greatest(n_words, 1), 3)", "exclamations": "least(n_marks / greatest(n_words, 1), 3)",
    "capitals": "n_capitals / greatest(word_chars, 1)", "variety": "n_distinct_words / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)", "repeated_lines": "n_dup_lines / greatest(n_lines, 1)"}
METADATA = {"declared_length": "ln(1 + greatest(coalesce(n_chars, 0), 0))"} | {
    f"{c}_{i}": f"CAST(pmod(xxhash64(coalesce({c}, '')), {CATEGORIES}) = {i} AS INT)"
    for c in ("source", "lang") for i in range(CATEGORIES)}


@dataclass
class Logistic:
    """A ridge-regularised logistic model of standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, spread = x.mean(0), np.maximum(x.std(0), 1e-3)
        z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
        pull = np.full(z.shape[1], ridge)
        pull[0] = 1e-3
        w = np.zeros(z.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(pull), z.T @ (y - p) - pull * w)
            w = w + np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-4:
                break
        return cls(mean, spread, w)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + (x - self.mean) / self.spread @ self.weights[1:]

    def expression(self, features: dict[str, str]) -> str:
        slopes = self.weights[1:] / self.spread
        start = float(self.weights[0] - slopes @ self.mean)
        return " + ".join([f"{start!r}D"] + [f"{float(s)!r}D * ({f})" for s, f in zip(slopes, features.values())])


def co_train(content: np.ndarray, metadata: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> tuple[Logistic, Logistic]:
    """Fit both views; ``label`` is 0, 1, or -1 for unlabelled rows, which the views label for each other."""
    views, taught = (content, metadata), [label.copy(), label.copy()]
    for _ in range(rounds):
        models = [Logistic.fit(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught)]
        for k, model in enumerate(models):
            open_rows = np.flatnonzero(taught[1 - k] < 0)
            odds = model.log_odds(views[k][open_rows])
            sure = np.flatnonzero(np.abs(odds) >= np.log(SURE / (1 - SURE)))
            sure = sure[np.argsort(-np.abs(odds[sure]), kind="stable")][:int(SHARED * (label < 0).sum())]
            taught[1 - k][open_rows[sure]] = odds[sure] > 0
    return tuple(Logistic.fit(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught))


def _sample(rows: DataFrame, most: int, columns: list[Column]) -> np.ndarray:
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select(*columns).toPandas()
    return picked.to_numpy(np.float64)


def train(described: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Column:
    """The log-odds that a document is good, as an expression over ``described`` (counts and metadata).

    Without labels of both kinds it is zero: nothing is known.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("_y")))
    features = [F.expr(f"CAST({e} AS DOUBLE)").alias(n) for n, e in {**CONTENT, **METADATA}.items()]
    rows = described.join(known, "doc_id", "left")
    labelled = _sample(rows.where("_y IS NOT NULL"), sample, [*features, F.col("_y")])
    unlabelled = _sample(rows.where("_y IS NULL"), sample, [*features, F.lit(-1).alias("_y")])
    apart = np.arange(len(labelled)) % 4 == 3  # these calibrate
    fit, check = np.concatenate([labelled[~apart], unlabelled]), labelled[apart]
    if len(set(labelled[~apart, -1])) < 2 or len(set(check[:, -1])) < 2:
        return F.lit(0.0)
    n = len(CONTENT)
    content, metadata = co_train(fit[:, :n], fit[:, n:-1], fit[:, -1])
    views = np.column_stack([content.log_odds(check[:, :n]), metadata.log_odds(check[:, n:-1])])
    both = Logistic.fit(np.clip(views, -20, 20), check[:, -1])
    capped = {k: f"greatest(-20D, least(20D, {m.expression(f)}))"
              for k, m, f in (("content", content, CONTENT), ("metadata", metadata, METADATA))}
    return F.expr(both.expression(capped))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    Null texts count as empty and null metadata as a category of its own. Rows that repeat a
    ``doc_id`` are one document, described by its smallest counts.
    """
    counts = measure(docs)
    counts = counts.groupBy("doc_id").agg(*[F.min(c).alias(c) for c in counts.columns if c != "doc_id"])
    about = docs.groupBy("doc_id").agg(F.min("source").alias("source"), F.min("lang").alias("lang"), F.min("n_chars").alias("n_chars"))
    described = common.store(counts.join(about, counts["doc_id"].eqNullSafe(about["doc_id"])).drop(about["doc_id"]), "described")
    score = 1 / (1 + F.exp(-train(described, labels)))
    return described.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one document in five never teaches and measures the result."""
    out = classify(common.read(spark, folder, "documents"), common.read(spark, folder, "labels"))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
