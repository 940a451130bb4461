"""Toxic passages by maximum-scoring segment search over token log-odds.

Labelled texts give every word its log-odds of occurring in toxic rather than clean texts,
smoothed by a Dirichlet prior; words without clear evidence share one small negative score.
A linear-time scan then finds every maximal-scoring run of words in a text, and extreme-value
statistics turn a run's score into the chance that clean text of that length holds one as strong.
How much evidence makes a text toxic is learnt from labelled texts, each judged by what the others
teach: a word that only looks toxic because of the text at hand does not count there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common

WORD = re.compile(r"[^\W_]+")
# Dirichlet pseudo-count of each word, spread over both sides like the texts: a word of few texts stays near zero.
PRIOR = 1.0
# Standard errors by which a word's log-odds must exceed zero to become a term.
CLEAR = 3.0
# Log-odds of a term at least, about 7 times likelier in toxic texts: words that merely lean would add up in long texts.
STRONG = 2.0
# Score of a word that is not a term: how fast a passage fades between terms.
FADE = -0.2
# Labelled texts that a model is fitted on at most.
MAX_LABELS = 50_000
BATCH_ROWS = 2_000


@dataclass(frozen=True)
class TermModel:
    """Log-odds by term; ``scale`` (lambda) and ``density`` (K) of the extreme-value law of clean text.

    A term has three scores: from all labelled texts, with one clean text left out, and with one
    toxic text left out. A score of zero means that the word is no term then.
    """

    scores: dict[str, tuple[float, float, float]]
    scale: float
    density: float


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, BATCH_ROWS):
            yield b.slice(at, BATCH_ROWS)


def word_counts(labelled: DataFrame) -> DataFrame:
    """Per word, the number of toxic and of clean texts that hold it (columns ``text``, ``toxic``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            sides = Counter(), Counter()
            for text, toxic in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()):
                sides[toxic].update(set(WORD.findall((text or "").lower())))
            words = list(sides[0].keys() | sides[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([sides[1][w] for w in words], pa.int64()),
                 pa.array([sides[0][w] for w in words], pa.int64())], ["word", "toxic", "clean"])

    return (labelled.mapInArrow(count, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit(labelled: DataFrame) -> TermModel:
    """Learn the terms from all rows of ``labelled`` (``text``, ``toxic`` 0 or 1).

    Log-odds compare the shares of toxic and of clean texts that hold a word. Only the terms
    come to the driver: words that several labelled toxic texts share, so the labels bound their
    number. Without texts of both kinds there are no terms.
    """
    sizes = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("toxic").alias("all"),
                         F.coalesce(F.avg(F.length("text")), F.lit(1.0)).alias("chars")).first()
    toxic, clean = sizes["toxic"], sizes["all"] - sizes["toxic"]
    if not toxic or not clean:
        return TermModel({}, 1.0, 1.0)
    on_toxic = PRIOR * toxic / (toxic + clean)
    on_clean = PRIOR - on_toxic

    def measure(less_toxic: int, less_clean: int) -> Column:
        t = F.greatest(F.col("toxic") - less_toxic, F.lit(0)) + on_toxic
        c = F.greatest(F.col("clean") - less_clean, F.lit(0)) + on_clean
        odds = F.log(t / (toxic + on_toxic)) - F.log(c / (clean + on_clean))
        z = odds / F.sqrt(1 / t + 1 / c)
        return F.when((z >= CLEAR) & (odds >= STRONG), odds).otherwise(0.0)

    full, no_clean, no_toxic = measure(0, 0), measure(0, 1), measure(1, 0)
    terms = (word_counts(labelled)
             .select("word", "clean", full.alias("full"), no_clean.alias("no_clean"), no_toxic.alias("no_toxic"))
             .where("greatest(full, no_clean, no_toxic) > 0").collect())
    words_per_text = max(1.0, sizes["chars"] / 6)
    chance = [((r["clean"] + on_clean) / (clean + PRIOR) / words_per_text, r["full"]) for r in terms if r["full"]]
    return TermModel({r["word"]: (r["full"], r["no_clean"], r["no_toxic"]) for r in terms}, _scale(chance), 1 / words_per_text)


def _scale(chance: list[tuple[float, float]]) -> float:
    """The positive root of ``sum(p * exp(x * score)) = 1`` over the words of clean text, by bisection."""
    rest = 1 - sum(p for p, _ in chance)

    def over(x: float) -> bool:
        return rest * math.exp(x * FADE) + sum(p * math.exp(min(700.0, x * s)) for p, s in chance) > 1

    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if over(mid) else (mid, high)
    return max(low, 0.1)


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words as (first, last, score), best evidence in linear time.

    ``hits`` are the positions of terms with their positive scores, in order; every word
    between them scores ``FADE``. A run is kept apart from its neighbour when joining them
    would not raise the score of both.
    """
    # First and last word, total before and after, and the nearest earlier run that starts from a lower total. Following
    # these links instead of looking at every run keeps the time in proportion to the terms.
    runs: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in hits:
        total += FADE * (at - last - 1)
        first, before, lower = at, total, len(runs) - 1
        total, last = total + score, at
        while True:
            while lower >= 0 and runs[lower][2] >= before:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][3] >= total:
                break
            joined = lower
            first, _, before, _, lower = runs[joined]
            del runs[joined:]
        runs.append((first, at, before, total, lower))
    return [(first, end, after - before) for first, end, before, after, _ in runs]


def evidence(scores: list[float], n_words: int, model: TermModel) -> float:
    """Minus the log of the chance expectation of the best r runs together, at the best r; minus infinity if none."""
    base, total, best = math.log(model.density * max(n_words, 1 / model.density)), 0.0, -math.inf
    for r, s in enumerate(sorted(scores, reverse=True), 1):
        total += model.scale * s - base
        best = max(best, total - (math.lgamma(r + 1) if r > 1 else 0.0))
    return best


def passages(docs: DataFrame, model: TermModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: ``evidence`` (minus the log of its chance expectation), ``n_words`` and significant ``passages``.

    ``evidence_if_clean`` and ``evidence_if_toxic`` are the evidence that is left when the text itself
    taught the model as a clean or a toxic one, and that lesson is taken back.

    A passage is (first word, last word, score), significant when clean text of that length
    is expected to hold fewer than one run as strong. Null and empty texts, and texts without
    terms, have null evidence. Repeated rows are scored one by one; ``text_hash`` (xxhash64) tells texts of one id apart.
    """
    schema = docs.select(F.col(id_col)).schema[0]
    passage = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])
    shared = docs.sparkSession.sparkContext.broadcast((model.scores, model.scale, model.density))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = TermModel(*shared.value)
        terms = m.scores
        for b in _slices(batches):
            scores, sizes, found = ([], [], []), [], []
            for t in b.column(1).to_pylist():
                words = WORD.findall((t or "").lower())
                hits = [(i, terms[w]) for i, w in enumerate(words) if w in terms]
                full, *left = (maximal_segments([(i, s[k]) for i, s in hits if s[k]]) for k in range(3))
                for out, runs in zip(scores, (full, *left)):
                    out.append(evidence([r[2] for r in runs], len(words), m) if runs else None)
                sizes.append(len(words))
                found.append([{"first": a, "last": z, "score": s} for a, z, s in full
                              if m.density * len(words) * math.exp(-m.scale * s) < 1])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), *(pa.array(x, pa.float64()) for x in scores), pa.array(sizes, pa.int32()),
                 pa.array(found, pa.list_(passage))],
                [id_col, "text_hash", "evidence", "evidence_if_clean", "evidence_if_toxic", "n_words", "passages"])

    return docs.select(F.col(id_col), F.col(text), F.xxhash64(text).alias("_hash")).mapInArrow(
        scan, f"`{id_col}` {schema.dataType.simpleString()}, text_hash long, evidence double, evidence_if_clean double, "
              "evidence_if_toxic double, n_words int, passages array<struct<first:int,last:int,score:double>>")


def held_out(doc_id: Column) -> Column:
    """One document in five never teaches; its labels only measure the result."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int = MAX_LABELS) -> DataFrame:
    """Texts with a label of 0 or 1, except the held-out ones; a document labelled twice counts once, with the larger.

    At most ``most`` labels teach, chosen by a hash of the id. That bounds the table sent to every
    task, so the texts stay where they are.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", label)


def logistic_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Shift and slope of the likeliest curve through (evidence, toxic texts, all texts), by Newton steps that never lose ground."""
    def loss(shift: float, slope: float) -> float:
        total = shift * shift / 50 + (slope - 1) ** 2 / 2  # a mild pull towards shift 0 and slope 1
        for x, toxic, n in points:
            at = shift + slope * x
            total += n * (max(at, 0.0) + math.log1p(math.exp(-abs(at)))) - toxic * at
        return total

    shift, slope = 0.0, 1.0
    least = loss(shift, slope)
    for _ in range(50):
        g0, g1, h00, h01, h11 = -shift / 25, 1 - slope, 1 / 25, 0.0, 1.0
        for x, toxic, n in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, shift + slope * x))))
            g0, g1, w = g0 + toxic - n * p, g1 + x * (toxic - n * p), n * p * (1 - p)
            h00, h01, h11 = h00 + w, h01 + x * w, h11 + x * x * w
        det = h00 * h11 - h01 * h01
        d0, d1, step = (g0 * h11 - g1 * h01) / det, (g1 * h00 - g0 * h01) / det, 1.0
        while step > 1e-9 and loss(shift + step * d0, slope + step * d1) >= least:
            step /= 2
        if step <= 1e-9:
            break
        shift, slope = shift + step * d0, slope + step * d1
        least = loss(shift, slope)
    return shift, max(0.05, slope)


def calibrate(scored: DataFrame, labels: DataFrame) -> Column:
    """The probability that a text is toxic given its ``evidence``, learnt from the labels that may teach.

    Texts with evidence follow a logistic curve over whole units of it, which starts from a slope
    of one: evidence is a log-likelihood. A labelled text counts with the evidence that the other
    texts give it. Only the counts per unit come to the driver.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    own = F.when(F.col("toxic") == 1, F.col("evidence_if_toxic")).otherwise(F.col("evidence_if_clean"))
    unit = F.when(own.isNotNull(), F.round(F.least(F.greatest(own, F.lit(-50.0)), F.lit(50.0)))).alias("unit")
    counts = (scored.join(known, "doc_id").groupBy(unit)
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).collect())
    plain = [(r["toxic"], r["all"]) for r in counts if r["unit"] is None]
    rest = min(0.49, (sum(t for t, _ in plain) + 0.5) / (sum(n for _, n in plain) + 10))
    shift, slope = logistic_curve([(r["unit"], r["toxic"], r["all"]) for r in counts if r["unit"] is not None])
    chance = 1 / (1 + F.exp(-(F.lit(shift) + F.lit(slope) * F.col("evidence"))))
    return F.when(F.col("evidence").isNull(), F.lit(rest)).otherwise(F.greatest(chance, F.lit(rest)))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``passages`` of every row with a ``score`` from 0 to 1, learnt from those rows that have a label."""
    found = common.store(passages(docs, fit(labelled_documents(docs, labels, "toxic"))), "toxic-passages")
    return found.withColumn("score", calibrate(found, labels)).drop("evidence_if_clean", "evidence_if_toxic")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the folder's labels, with the passages that show it."""
    docs = common.read(spark, folder, "documents")
    return score(docs, common.read(spark, folder, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words", "passages")
