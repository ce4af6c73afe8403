"""Positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative examples.

The class prior (the fraction of good text in the corpus) is estimated by the best-bin method of Garg et al.,
"Mixture Proportion Estimation and PU Learning" (2021). The classifier then minimises the risk of Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aftercare.llm.batches import sorted_distinct, make_text_udf
from aftercare.llm.fitting import Model, fit_logistic, sample_texts, sigmoid
from aftercare.llm.text import Words, code_points, window_hashes
from aftercare.operators.blocks import to_list_array, to_matrix
from aftercare.schema import SEED

MAX_EXAMPLES = 10_000

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_END, _STOP, _EMPHASIS, _SYMBOL = (
    _CHARACTER_CLASSES
) = range(8)
_WORD_LENGTH_BOUNDS = (2, 4, 7, 12, 20)
_REPEAT_RUN_LENGTHS = (2, 8)
N_FEATURES = (
    len(_CHARACTER_CLASSES)
    + len(_WORD_LENGTH_BOUNDS)
    + 1
    + len(_REPEAT_RUN_LENGTHS)
    + 1
)

_STEPS, _STEP_SIZE, _PENALTY = 600, 0.05, 1e-3


@dataclass(frozen=True)
class QualityModel(Model):
    """Linear model over ``extract_style_features``. ``prior`` is the estimated fraction of good text in the corpus."""

    weights: list[float]
    intercept: float
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_ids: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = SEED,
    ) -> "QualityModel":
        """Train on seeded samples of the trusted documents and of all ``docs``, each capped at ``max_examples``.

        If either sample has fewer than two documents, return a constant model that scores every text 0.5.
        """
        trusted = _sample_features(docs, trusted_ids, max_examples, "trusted", seed)
        unlabelled = _sample_features(docs, docs, max_examples, "unlabelled", seed)
        if min(len(trusted), len(unlabelled)) < 2:
            return cls([0.0] * N_FEATURES, 0.0, 0.5)

        mean = unlabelled.mean(axis=0)
        scale = unlabelled.std(axis=0) + 0.05
        trusted, unlabelled = (
            np.insert((features - mean) / scale, 0, 1.0, axis=1)
            for features in (trusted, unlabelled)
        )
        prior = estimate_class_prior(trusted, unlabelled)
        intercept, weights = np.split(minimise_pu_risk(trusted, unlabelled, prior), [1])
        return cls(
            (weights / scale).tolist(),
            float(intercept[0] - mean @ (weights / scale)),
            prior,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1, where 0.5 or more indicates good text.

        Null text is scored as an empty string. Rows are scored independently, so identical texts get the same score.
        """

        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (extract_style_features(texts) * self.weights).sum(axis=1)
                    + self.intercept
                )
            )

        return docs.withColumn(
            "score", make_text_udf(predict_quality, "double")("text")
        )


def estimate_class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positive (good) rows in the unlabelled sample.

    A trusted-versus-unlabelled classifier is fitted on each of two folds and ranks the other. The top-ranked
    rows are assumed to be positive, so the fraction of unlabelled rows above a cutoff is the prior times the
    fraction of trusted rows above it. The cutoff with the lowest upper confidence bound on that ratio is used.
    """
    features = np.vstack([trusted, unlabelled])
    is_trusted = np.arange(len(trusted) + len(unlabelled)) < len(trusted)
    logits = np.zeros(len(features))
    is_odd = np.arange(len(features)) % 2 == 1
    for train_mask in (is_odd, ~is_odd):
        weights = fit_logistic(
            features[train_mask].dot,
            features[train_mask].T.dot,
            is_trusted[train_mask],
            np.ones(features.shape[1]),
        )
        logits[~train_mask] = features[~train_mask] @ weights
    ranked_labels = is_trusted[np.argsort(-logits)]
    cutoffs = np.flatnonzero(np.diff(np.sort(-logits), append=np.inf))
    trusted_fraction = np.cumsum(ranked_labels)[cutoffs] / len(trusted) + 1e-12
    unlabelled_fraction = np.cumsum(~ranked_labels)[cutoffs] / len(unlabelled)
    margin = sum(
        np.sqrt(np.log(40) / (2 * len(sample))) for sample in (trusted, unlabelled)
    )
    best_idx = np.argmin((unlabelled_fraction + margin) / trusted_fraction)
    return min(float(unlabelled_fraction[best_idx] / trusted_fraction[best_idx]), 1.0)


def minimise_pu_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss, using full-batch Adam.

    The negative-class risk is estimated as the risk on unlabelled text minus the prior times the risk on trusted
    text. An estimate below zero means the model is overfitting, so that step does gradient ascent on it instead.
    """
    weights, first_moment, second_moment = np.zeros((3, trusted.shape[1]))

    def mean_score_and_gradient(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    for step in range(1, _STEPS + 1):
        trusted_score, trusted_gradient = mean_score_and_gradient(trusted)
        unlabelled_score, unlabelled_gradient = mean_score_and_gradient(unlabelled)
        negative_risk_gradient = unlabelled_gradient - prior * trusted_gradient
        if unlabelled_score >= prior * trusted_score:
            gradient = (
                negative_risk_gradient
                - prior * trusted_gradient
                + _PENALTY * np.append(0, weights[1:])
            )
        else:
            gradient = -negative_risk_gradient
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = weights - _STEP_SIZE * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
    return weights


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return each full text's square-rooted frequencies of character classes, word lengths, repeated n-grams and doubled words."""

    def relative_frequencies(
        text_indices: np.ndarray, categories: np.ndarray, n_categories: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_categories + categories,
            minlength=len(texts) * n_categories,
        ).reshape(len(texts), n_categories)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    characters, char_text_indices = code_points(
        [text or "" for text in texts.to_pylist()]
    )
    words = Words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    length_classes = np.searchsorted(
        _WORD_LENGTH_BOUNDS, words.ends - words.starts, "right"
    )

    def count_repeated_ngrams(width: int) -> np.ndarray:
        ngram_hashes = window_hashes(hashes, width)
        end_text_indices = text_indices[width - 1 :]
        keys = (end_text_indices << 44 | (ngram_hashes >> 20).view(np.int64))[
            text_indices[: len(ngram_hashes)] == end_text_indices
        ]
        n_total, n_distinct = (
            np.bincount(key_array >> 44, minlength=len(texts))
            for key_array in (keys, sorted_distinct(keys))
        )
        return n_total - n_distinct

    n_doubled = np.bincount(
        text_indices[1:][
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ],
        minlength=len(texts),
    )
    feature_groups = [
        relative_frequencies(
            char_text_indices, _character_classes(characters), len(_CHARACTER_CLASSES)
        ),
        relative_frequencies(
            text_indices, length_classes, len(_WORD_LENGTH_BOUNDS) + 1
        ),
        np.column_stack([*map(count_repeated_ngrams, _REPEAT_RUN_LENGTHS), n_doubled])
        / np.maximum(words.counts, 1)[:, None],
    ]
    return np.sqrt(np.hstack(feature_groups))


def _character_classes(characters: np.ndarray) -> np.ndarray:
    alphabet = np.arange(characters.max(initial=0) + 1, dtype=np.uint32).view("U1")
    class_masks = {
        _LINE_END: alphabet == "\n",
        _SPACE: np.strings.isspace(alphabet),
        _UPPER: np.strings.isupper(alphabet),
        _LOWER: np.strings.isalpha(alphabet),
        _DIGIT: np.strings.isdigit(alphabet),
        _STOP: np.isin(alphabet, list(".,;:")),
        _EMPHASIS: np.isin(alphabet, list("!?")),
    }
    return (
        np.select(list(class_masks.values()), list(class_masks), _SYMBOL)
        .astype(np.uint8)
        .take(characters)
    )


def _sample_features(
    docs: DataFrame, eligible_docs: DataFrame, limit: int, purpose: str, seed: int
) -> np.ndarray:
    features_udf = make_text_udf(
        lambda texts: to_list_array(extract_style_features(texts)), "array<double>"
    )
    sample = sample_texts(docs, eligible_docs.select("doc_id"), limit, purpose, seed)
    feature_table = sample.select(
        "doc_id", features_udf("text").alias("features")
    ).toArrow()
    return to_matrix(feature_table.sort_by("doc_id")["features"])
