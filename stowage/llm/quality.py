"""A text quality classifier trained with weak supervision.

Overlapping labeling functions vote on every text. Expectation-maximization estimates the accuracy
of each function from those votes, giving each text a probability of being good. These are used as
soft labels to train a logistic regression on hashed features, which makes the final predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from stowage.functions.numeric import deterministic_uniform
from stowage.llm.frames import terms, sanitize_text, with_fields
from stowage.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from stowage.llm.signals import NUM_FEATURES, INSULTS, hashed_features, text_signals
from stowage.llm.workers import apply_in_batches
from stowage.session import create_small_dataframe

# Clip soft labels away from 0 and 1 to keep the weights finite.
_MIN_UNCERTAINTY = 0.001
_TEXTS_PER_SHARD = 4_000
_DESCENT_STEPS = 100
_L2_PENALTY = 1e-6
_SPARSE_VECTOR_SCHEMA = "struct<at: array<long>, values: array<double>>"


@dataclass(frozen=True)
class LabelingFunction:
    """Threshold one signal: vote good at or below ``good``, bad at or above ``bad``, else abstain.

    If ``bad`` is the lower threshold, the direction is reversed and high values are good. Abstains
    on texts with fewer than ``least_words`` words.
    """

    signal: str
    good: float
    bad: float
    least_words: int = 10

    def vote(self, signals: Column) -> Column:
        scaled_signal = (signals[self.signal] - self.good) / (self.bad - self.good)
        too_short = signals["words"] < self.least_words
        vote = (
            when(too_short, ABSTAIN)
            .when(scaled_signal <= 0, GOOD)
            .when(scaled_signal >= 1, BAD)
        )
        return vote.otherwise(ABSTAIN).cast("byte")


#: Default heuristics for prose in languages with space-delimited words.
LABELING_FUNCTIONS = (
    LabelingFunction("marks", good=0.1, bad=0.2),
    LabelingFunction("plain_words", good=0.65, bad=0.5),
    LabelingFunction("shouted_words", good=0.1, bad=0.5),
    LabelingFunction("letterless_words", good=0.1, bad=0.25),
    LabelingFunction("short_words", good=0.15, bad=0.05, least_words=30),
    LabelingFunction("sentence_ends", good=0.03, bad=0.01, least_words=50),
    LabelingFunction("stutters", good=0.05, bad=0.25),
    LabelingFunction("repeated_phrases", good=0.15, bad=0.4),
    LabelingFunction("insults", good=0, bad=2, least_words=1),
)


@dataclass(frozen=True)
class QualityModel:
    """The labeling functions, the fitted label model and the linear scorer trained from them."""

    labellers: Sequence[LabelingFunction]
    insults: Sequence[str]
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        return apply_in_batches(
            partial(_score_batch, self.weights, self.bias),
            sanitize_text(text),
            "double",
        )


def expand_insult_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 30_000,
    max_words: int = 10_000,
) -> list[str]:
    """Extend the lexicon of the ``insults`` labeling function to the languages in the corpus.

    A word is added if it appears in at least five texts whose ``doc_id`` is labeled ``toxic`` = 1,
    and rarely in texts labeled 0. At most ``max_labels`` labels are sampled by hash and broadcast.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sample_df = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_labels)
    labeled_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    words = labeled_df.select(
        "toxic", explode(array_distinct(terms(sanitize_text()))).alias("word")
    )
    toxic_words = (
        words.groupBy("word")
        .agg(F.sum("toxic").alias("texts"), avg("toxic").alias("share"))
        .filter(
            (col("texts") >= 5) & (col("share") >= 0.9) & col("word").rlike(r"^\p{L}+$")
        )
    )
    top_words = toxic_words.orderBy(desc("texts"), "word").take(max_words)
    return [*INSULTS, *(row.word for row in top_words)]


def train_quality_model(
    documents: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    insults: Sequence[str] = INSULTS,
    sample_texts: int = 20_000,
) -> QualityModel:
    """Train a quality model on the ``text`` column of unlabeled documents.

    The label model is fitted on the votes for all texts, aggregated into counts per vote pattern
    (at most 3^n for n labeling functions). The scorer is fitted on about ``sample_texts`` texts,
    sampled by hash. Both steps deduplicate texts so that duplicates cannot bias the fit. A model
    trained on empty input classifies every text that contains words as good.
    """
    texts = documents.select(sanitize_text().alias("text"))
    signals = text_signals(col("text"), insults).alias("signals")
    votes_col = _apply_labeling_functions(labeling_functions, col("signals")).alias(
        "votes"
    )
    signals_df = texts.select(xxhash64("text").alias("hash"), signals)
    pattern_counts = sorted(
        signals_df.groupBy(votes_col).agg(count_distinct("hash")).collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labeling_functions)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    label_model = fit_label_model(votes, counts)

    probabilities = label_model.posterior(votes)[:, 0].clip(
        _MIN_UNCERTAINTY, 1 - _MIN_UNCERTAINTY
    )
    soft_labels = create_small_dataframe(
        documents.sparkSession,
        zip(votes.tolist(), probabilities),
        "votes array<byte>, chance double",
    )
    is_sampled = deterministic_uniform(col("text"), seed=0) < sample_texts / max(
        counts.sum(), 1
    )
    num_shards = max(1, round(min(sample_texts, counts.sum()) / _TEXTS_PER_SHARD))
    sample_df = texts.filter(is_sampled).distinct()
    features_df = sample_df.select(
        pmod(F.hash("text"), num_shards).alias("shard"),
        apply_in_batches(_to_sparse_vectors, col("text"), _SPARSE_VECTOR_SCHEMA).alias(
            "features"
        ),
        signals,
    ).select("shard", "features.*", votes_col)

    # Set the bias to the prior log-odds, so short texts with little evidence default to the prior.
    good_prior = label_model.shares[0].clip(_MIN_UNCERTAINTY, 1 - _MIN_UNCERTAINTY)
    bias = float(np.log(good_prior / (1 - good_prior)))
    weights = _fit_scorer(
        features_df.join(broadcast(soft_labels), "votes"), num_shards, bias
    )
    return QualityModel(labeling_functions, insults, label_model, weights, bias)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, ``keep`` (score >= ``threshold``) and ``objections`` columns.

    ``objections`` explains a decision by listing the signals whose labeling functions voted bad.
    Null and empty texts score 0. No rows are dropped; existing columns of these names are replaced.
    """
    signal_names = lit([lf.signal for lf in model.labellers])

    def build_columns(result: Column) -> dict[str, Column]:
        votes = _apply_labeling_functions(model.labellers, result["signals"])
        objections = zip_with(
            signal_names, votes, lambda name, vote: when(vote == BAD, name)
        )
        return {
            "quality_score": result["score"],
            "keep": result["score"] >= threshold,
            "objections": array_compact(objections),
        }

    score = model.score(col("text"))
    signals = text_signals(col("text"), model.insults)
    return with_fields(
        documents, struct(score.alias("score"), signals.alias("signals")), build_columns
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` would mark ``keep``, with columns unchanged."""
    return documents.filter(model.score(col("text")) >= threshold)


def _apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], signals: Column
) -> Column:
    return F.array(*(lf.vote(signals) for lf in labeling_functions))


def _fit_scorer(examples: DataFrame, num_shards: int, bias: float) -> np.ndarray:
    """Fit each shard of the examples in a separate task and average the weights."""
    sharded = examples.repartitionById(num_shards, "shard").groupBy("shard")
    shard_weights = sharded.applyInArrow(
        lambda shard: _fit_shard(shard, bias), "feature long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("feature").agg(avg("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(NUM_FEATURES)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return weights


def _fit_shard(examples: pa.Table, bias: float) -> pa.Table:
    """Fit a logistic regression on soft labels using Nesterov accelerated gradient descent."""
    targets = examples["chance"].to_numpy()
    rows = pc.list_parent_indices(examples["at"]).to_numpy()
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("at", "values")
    )
    # The curvature of the loss is at most a quarter of the feature vectors' mean squared norm.
    step_size = 1 / (values @ values / len(targets) / 4 + _L2_PENALTY)
    weights = lookahead = np.zeros(NUM_FEATURES)
    for iteration in range(_DESCENT_STEPS):
        log_odds = bias + np.bincount(rows, lookahead[indices] * values, len(targets))
        errors = (_sigmoid(log_odds) - targets) / len(targets)
        gradient = (
            np.bincount(indices, errors[rows] * values, NUM_FEATURES)
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return pa.table({"feature": np.arange(NUM_FEATURES), "weight": weights})


def _to_sparse_vectors(texts: pa.Array) -> pa.Array:
    rows, indices, values = hashed_features(texts)
    flat_indices, inverse = np.unique(
        rows * NUM_FEATURES + indices, return_inverse=True
    )
    offsets = np.searchsorted(
        flat_indices, np.arange(len(texts) + 1) * NUM_FEATURES
    ).astype(np.int32)
    sums = np.bincount(inverse, values).astype(float)
    fields = (
        pa.ListArray.from_arrays(offsets, array)
        for array in (flat_indices % NUM_FEATURES, sums)
    )
    return pa.StructArray.from_arrays([*fields], ["at", "values"])


def _score_batch(weights: np.ndarray, bias: float, texts: pa.Array) -> pa.Array:
    rows, indices, values = hashed_features(texts)
    log_odds = bias + np.bincount(rows, weights[indices] * values, len(texts))
    has_words = np.bincount(rows, minlength=len(texts)) > 0
    return pa.array(has_words * _sigmoid(log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
