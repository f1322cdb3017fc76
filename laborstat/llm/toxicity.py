"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

A feature is an n-gram of the lower-cased text, present or not. Its value is the
log ratio of how often toxic and other training texts have it, so that telling
n-grams reach the regression loud and common ones silent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from laborstat.llm.staging import staged

LENGTHS = (4, 5)
_BITS = 22
_PART_CHARS = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The hashed n-grams (0 to 2^22 - 1) of the whole text, with repeats, a part at a time."""
    padded = f" {text.lower()} "
    reach = max(LENGTHS) - 1
    for start in range(0, max(1, len(padded) - reach), _PART_CHARS):
        part = padded[start : start + _PART_CHARS + reach]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        hashed = codes
        for n in range(2, max(LENGTHS) + 1):
            if len(hashed) < 2:
                break
            hashed = (hashed[:-1] * _MULTIPLIER) ^ codes[n - 1 :]
            if n in LENGTHS:
                mixed = (hashed ^ (hashed >> np.uint64(29))) * _MULTIPLIER
                yield (mixed >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of the chosen n-grams; `slot` leads from a hashed n-gram to its weight, -1 for all others."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def slots(self) -> np.ndarray:
        slot = np.full(1 << _BITS, -1, np.int32)
        slot[self.buckets] = np.arange(len(self.buckets))
        return slot


def present(text: str, slot: np.ndarray) -> np.ndarray:
    """The chosen n-grams that the text has, each once."""
    found = [s[s >= 0] for s in (slot[g] for g in ngrams(text))]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


def training_labels(labels: DataFrame, train: Column) -> DataFrame:
    """doc_id and toxic (0 or 1) of each document to learn from; `train` says which ids may be.

    A document with several labels counts as toxic if one of them says so; null
    labels and ids are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & train)
    return known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def training_sample(docs: DataFrame, known: DataFrame, rows_per_class: int) -> DataFrame:
    """Labelled texts for training: at most `rows_per_class` of either class, picked by the hash of doc_id."""
    picked = [
        known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)
    ]
    few = picked[0].union(picked[1]).select(F.col("doc_id").alias("labelled"), "toxic")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(few), F.col("doc_id") == F.col("labelled")).select("toxic", "text")


def _presence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _BITS), np.int32)
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            grams = list(ngrams(text.as_py()))
            if grams:
                counts[toxic, np.unique(np.concatenate(grams))] += 1
    used = np.flatnonzero(counts.any(axis=0))
    for start in range(0, len(used), 1 << 17):
        some = used[start : start + (1 << 17)]
        columns = [pa.array(some), *(pa.array(counts[c, some].astype(np.int64)) for c in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "clean", "toxic"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    train: Column | None = None,
    rows_per_class: int = 10_000,
    max_features: int = 2048,
    certainty: float = 2.5,
) -> ToxicityModel:
    """Trains on a bounded sample: `rows_per_class` labelled documents of either class at most.

    N-grams are features if their log ratio is over `certainty` standard errors from 0,
    the surest `max_features` at most. Where the sample thins one class more than the
    other, the bias makes up for it: scores follow the classes' real shares. Without texts of both classes the model has
    no features and scores every text by the share of toxic ones (one half if none).
    """
    known = training_labels(labels, F.lit(True) if train is None else train)
    sample = staged(training_sample(docs, known, rows_per_class).repartition(8), "toxicity")
    thinned = {r["toxic"]: max(1.0, r["count"] / rows_per_class) for r in known.groupBy("toxic").count().collect()}
    correction = float(np.log(thinned.get(1, 1.0) / thinned.get(0, 1.0)))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((toxic + 0.5) / (clean + 0.5))) + correction
    if not toxic or not clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
    counts = (
        sample.mapInArrow(_presence_counts, "gram long, clean long, toxic long")
        .groupBy("gram")
        .agg((F.sum("clean") + 1).alias("clean"), (F.sum("toxic") + 1).alias("toxic"))
    )
    ratio = F.log(F.col("toxic") / F.lit(toxic + 2.0)) - F.log(F.col("clean") / F.lit(clean + 2.0))
    sure = F.abs("ratio") / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    chosen = (
        counts.withColumn("ratio", ratio)
        .withColumn("sure", sure)
        .where(F.col("sure") > certainty)
        .orderBy(F.desc("sure"), "gram")
        .limit(max_features)
        .select("gram", "ratio")
        .toPandas()
    )
    buckets, ratios = chosen["gram"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)
    model = ToxicityModel(buckets, np.zeros(len(buckets)), prior)
    shared = docs.sparkSession.sparkContext.broadcast(buckets)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = ToxicityModel(shared.value, shared.value, 0.0).slots()
        for batch in batches:
            found = [present(t.as_py(), slot) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "has"])

    table = sample.mapInArrow(features, "toxic int, has array<int>").toArrow()
    is_toxic = table["toxic"].to_numpy().astype(float)
    has = table["has"].combine_chunks()
    columns = has.flatten().to_numpy()
    rows = np.repeat(np.arange(len(is_toxic)), has.value_lengths().to_numpy())
    weights, bias = _logistic(rows, columns, ratios, is_toxic)
    return ToxicityModel(model.buckets, weights * ratios, bias + correction)


def _logistic(
    rows: np.ndarray, columns: np.ndarray, ratios: np.ndarray, is_toxic: np.ndarray, penalty: float = 1e-4, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Weights and bias of the regression, by gradient steps with moments (Adam)."""
    n, values = len(is_toxic), ratios[columns]
    theta, first, second = (np.zeros(len(ratios) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[columns] * values, n) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - is_toxic
        gradient = np.append(np.bincount(columns, error[rows] * values, len(ratios)) / n, error.mean())
        gradient[:-1] += penalty * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _margins(model: ToxicityModel) -> Callable[[str | None], float]:
    """The log odds of a text."""
    slot = model.slots()
    return lambda text: model.bias + float(model.weights[present(text or "", slot)].sum())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of `docs` with its toxicity score (0 to 1) in a new last column `toxicity`.

    Whole texts are scored; null and empty ones get what the model gives a text
    without features. An earlier column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = _margins(shared.value)
        for batch in batches:
            margins = [margin(t.as_py()) for t in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    rows = docs.drop("toxicity").withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("toxicity", DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `threshold`, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = _margins(shared.value)
        most = np.log(threshold / (1 - threshold))
        for batch in batches:
            yield batch.filter(pa.array([margin(t.as_py()) < most for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
