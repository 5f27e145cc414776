"""Toxicity scoring based on how well a text compresses with toxic and non-toxic dictionaries.

Spark counts word prefixes in labelled texts, and each class's most discriminative prefixes form
its zstandard dictionary. Every window of a text is compressed with both dictionaries. A logistic
regression, calibrated on out-of-fold texts, maps the number of windows above each threshold to a
probability.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm import arrays
from feedgauge.llm.compression import MIN_MATCH_LENGTH, DictionaryPair, WordEncoder
from feedgauge.llm.documents import text_or_empty
from feedgauge.llm.memory import releases_memory
from feedgauge.operators.frames import union_by_name
from feedgauge.storage.workspace import scratch

TOXICITY_THRESHOLD = 0.3

_WINDOW_WORDS = 16
_THRESHOLD_BYTES = (1, 6, 12)
_N_FEATURES = 2 * len(_THRESHOLD_BYTES) + 4
_N_FOLDS = 3
_MAX_PREFIX_LENGTH = 16
_CHUNK_BYTES = 1 << 20

# A prefix is selected for a class if it is at least this many times as frequent there as in the
# other class, and the log-likelihood ratio shows that the difference is significant.
_MIN_CONTRAST = 12
_MIN_EVIDENCE = 8


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: DictionaryPair
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts are scored too."""
        terms = F.zip_with(
            _extract_features(text, self.dictionaries),
            F.lit(self.weights.tolist()),
            lambda x, w: x * w,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text."""
    return docs.select("doc_id", model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score(text_or_empty()) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_entries: int = 4_000,
) -> ToxicityModel:
    """Train on ``labels(doc_id, toxic)``, using at most ``max_examples`` documents per class.

    Each dictionary holds at most ``max_entries`` word prefixes. Null labels are ignored, and a
    document with conflicting labels counts as toxic. If a class has no examples, the model cannot
    discriminate and every text scores roughly the fraction of toxic labels. With no labels at all,
    scores are close to zero.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(F.expr("max(boolean(toxic)) AS toxic"))
    encoder = WordEncoder()
    with scratch(docs.sparkSession) as materialize:
        labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
        label_counts = dict(labels.groupBy("toxic").count().collect())
        examples = materialize(_build_training_examples(docs, labels, max_examples))
        counts = materialize(_count_prefixes(examples, encoder))

        def build_dictionaries(holdout_fold: int | None) -> DictionaryPair:
            return DictionaryPair(
                encoder, *_select_top_prefixes(counts, holdout_fold, max_entries)
            )

        out_of_fold = union_by_name(
            examples.where(F.col("fold") == fold).select(
                "toxic",
                _extract_features(F.col("text"), build_dictionaries(fold)).alias(
                    "features"
                ),
            )
            for fold in range(_N_FOLDS)
        )
        return ToxicityModel(
            build_dictionaries(None),
            _calibrate(sorted(out_of_fold.collect()), label_counts),
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts. Identical texts are assigned the same ``fold``."""
    sampled_labels = union_by_name(
        labels.where(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for toxic in (True, False)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .selectExpr("text", "toxic", f"pmod(xxhash64(text), {_N_FOLDS}) AS fold")
        .distinct()
    )


def _count_prefixes(examples: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Count words by prefix (``beginning``), class and fold. Each word counts once per text."""

    @F.arrow_udf("array<string>")
    @releases_memory
    def distinct_words_udf(texts: pa.Array) -> pa.Array:
        word_arrays = []
        for chunk in arrays.slice_by_bytes(texts, _CHUNK_BYTES):
            code_points, offsets = encoder.words(texts[chunk].to_pylist())
            decoded = code_points.astype("<u4").tobytes().decode("utf-32-le")
            words = [
                list(set(decoded[start:end].split()))
                for start, end in pairwise(offsets)
            ]
            word_arrays.append(pa.array(words, pa.list_(pa.string())))
        return pa.concat_arrays(word_arrays)

    conditions = {
        f"{name}_{fold}": f"toxic = {toxic} AND fold = {fold}"
        for name, toxic in (("toxic", True), ("ordinary", False))
        for fold in range(_N_FOLDS)
    }
    lengths = (
        f"sequence({MIN_MATCH_LENGTH}, least(length(word) + 1, {_MAX_PREFIX_LENGTH}))"
    )
    return (
        examples.select(
            "toxic", "fold", F.explode(distinct_words_udf("text")).alias("word")
        )
        .where(f"length(word) + 1 >= {MIN_MATCH_LENGTH}")
        .groupBy("word")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr("*", f"explode({lengths}) AS length")
        .groupBy(F.expr("left(concat(word, ' '), length) AS beginning"))
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def _select_top_prefixes(
    counts: DataFrame, holdout_fold: int | None, max_entries: int
) -> list[list[str]]:
    """Return the most discriminative prefixes of the toxic and non-toxic classes, in that order."""
    folds = [fold for fold in range(_N_FOLDS) if fold != holdout_fold]
    classes = ("toxic", "ordinary")
    counts = counts.selectExpr(
        "beginning",
        *(
            " + ".join(f"{name}_{fold}" for fold in folds) + f" AS {name}"
            for name in classes
        ),
    )
    totals = counts.select(*(F.sum(name).alias(name) for name in classes)).first()
    if not all(totals):
        return [[], []]
    log_likelihood_ratio = sum(
        F.expr(
            f"IF({name} = 0, 0, {name} * ln({name} / (toxic + ordinary) / {prior}D))"
        )
        for name, prior in ((name, totals[name] / sum(totals)) for name in classes)
    )
    top_prefixes = union_by_name(
        counts.where(
            F.col(label) / totals[label] >= _MIN_CONTRAST * F.col(other) / totals[other]
        )
        .where(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "beginning")
        .limit(max_entries)
        .select("beginning", F.lit(label).alias("own"))
        for label, other in (classes, classes[::-1])
    ).collect()
    return [
        [prefix for prefix, label in top_prefixes if label == name] for name in classes
    ]


def _extract_features(text: Column, dictionaries: DictionaryPair) -> Column:
    """Build features from the count and fraction of windows passing each bytes-saved threshold."""

    def featurize_chunk(texts: list[str]) -> np.ndarray:
        savings, text_indices = dictionaries.savings(texts, _WINDOW_WORDS)
        n_windows = np.bincount(text_indices, minlength=len(texts))
        masks = [savings < 0, *(savings >= threshold for threshold in _THRESHOLD_BYTES)]
        n_passing = np.array(
            [np.bincount(text_indices[mask], minlength=len(texts)) for mask in masks]
        )
        # Length only moderates other signals: if no window passes, it does not affect the score.
        log_length = np.log1p(n_windows) * n_passing.any(axis=0)
        sqrt_fractions = np.sqrt(n_passing / (n_windows + 1))
        return np.vstack(
            [np.ones(len(texts)), log_length, sqrt_fractions, np.log1p(n_passing)]
        ).T

    @F.arrow_udf("array<double>")
    @releases_memory
    def features_udf(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_bytes(texts, _CHUNK_BYTES)
        rows = np.vstack(
            [featurize_chunk(texts[chunk].to_pylist()) for chunk in chunks]
        )
        return arrays.list_array(rows.ravel(), np.arange(len(rows) + 1) * _N_FEATURES)

    return features_udf(text)


def _calibrate(examples: list, label_counts: dict[bool, int]) -> np.ndarray:
    """Fit a ridge logistic regression, reweighting classes to match the full label distribution."""
    prior = np.append(-4.0, np.zeros(_N_FEATURES - 1))
    is_toxic = np.array([toxic for toxic, _ in examples], bool)
    features = np.array([values for _, values in examples]).reshape(-1, _N_FEATURES)
    sample_weights = np.ones(len(examples))
    for toxic in set(is_toxic.tolist()):
        in_class = is_toxic == toxic
        sample_weights[in_class] = (
            label_counts[toxic] / sum(label_counts.values()) / in_class.mean()
        )

    weights, penalty = prior, 0.1
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (sample_weights * (probs - is_toxic)) + penalty * (
            weights - prior
        )
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(_N_FEATURES), gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights
