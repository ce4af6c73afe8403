"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). An n-gram that occurs c times has a term
frequency of 1 + log c with no length normalisation, so an insult is not diluted by the surrounding text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, octet_length, zeroifnull

from aftercare.llm.batches import (
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
    run_offsets,
    make_text_udf,
)
from aftercare.llm.fitting import Model, fit_logistic, sample_texts, sigmoid
from aftercare.llm.text import code_points
from aftercare.schema import SEED
from aftercare.sources.storage import materialise

NGRAM_SIZES = range(4, 8)
HASH_BITS = 22
MAX_EXAMPLES = 20_000
MAX_FEATURES = 16_384
MAX_ENTRIES = 6_000_000

# Feature selection threshold, as half the G statistic of an n-gram's association with toxic texts.
_MIN_EVIDENCE = 6.0
_PRIOR_COUNT = 30.0
_L2_PENALTY = 0.1
_ENTRY_DTYPE = np.dtype([("column", "i4"), ("count", "f4")])


@dataclass(frozen=True)
class ToxicityModel(Model):
    """A logistic model with ratio-scaled ``weights`` for hashed ``ngrams`` and ``base_weights`` for intercept and length."""

    ngrams: list[int]
    weights: list[float]
    base_weights: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_entries: int = MAX_ENTRIES,
        seed: int = SEED,
    ) -> "ToxicityModel":
        """Fit on a seeded sample of at most ``max_examples`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``).

        Spark counts the sample's n-grams by class. Those most strongly associated with toxicity become
        features, limited so that the training matrix has at most ``max_entries`` non-zero values. Null labels
        are ignored. If the sample has no toxic examples every text scores 0, and if all are toxic, 1.
        """
        valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
            "label IN (0, 1)"
        )
        examples = materialise(
            sample_texts(docs, valid_labels, max_examples, "toxicity", seed)
        )
        top_ngrams = _log_count_ratios(examples).toArrow()
        top_ngrams = top_ngrams.filter(np.cumsum(top_ngrams["total"]) <= max_entries)
        vocabulary = _Vocabulary(top_ngrams["ngram"].to_pylist())
        ratios = np.asarray(top_ngrams["ratio"])

        entries = make_text_udf(vocabulary.entries, "binary")("text")
        n_bytes = zeroifnull(octet_length("text"))
        table = (
            examples.withColumns({"entries": entries, "n_bytes": n_bytes})
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
        targets = np.asarray(table["label"], float)
        if targets.all() or not targets.any():
            return cls([], [], [np.inf if targets.any() else -np.inf, 0.0])
        weights = _fit_weights(
            table["entries"].combine_chunks(),
            ratios,
            _base_features(table["n_bytes"]),
            targets,
        )
        return cls(
            vocabulary.ngrams, (weights[2:] * ratios).tolist(), weights[:2].tolist()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic.

        A null text is treated as empty. Rows are scored independently, so identical texts get identical scores.
        """
        vocabulary = _Vocabulary(self.ngrams)
        weights = np.array(self.weights)
        base_weights = self.base_weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, columns, counts = vocabulary.count(texts)
            base_logits = (
                _base_features(np.diff(flatten_bytes(texts)[1])) * base_weights
            ).sum(axis=1)
            return pa.array(
                sigmoid(
                    base_logits
                    + np.bincount(rows, weights[columns] * counts, len(texts))
                )
            )

        return docs.withColumn("score", make_text_udf(predict_proba, "double")("text"))


@dataclass(frozen=True)
class _Vocabulary:
    ngrams: list[int]

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(1 << HASH_BITS, -1, np.int16)
        columns[self.ngrams] = np.arange(len(self.ngrams))
        return columns

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, column and sublinear term frequency of each in-vocabulary n-gram in each text."""
        lookups = (
            (rows, self._columns.take(ngrams)) for rows, ngrams in _hash_ngrams(texts)
        )
        return _sublinear_term_frequencies(
            (rows[columns >= 0], columns[columns >= 0]) for rows, columns in lookups
        )

    def entries(self, texts: pa.Array) -> pa.Array:
        """Serialise the output of ``count`` as one binary value per text."""
        rows, *fields = self.count(texts)
        return to_binary_array(
            np.rec.fromarrays(fields, _ENTRY_DTYPE).view(np.int64),
            np.bincount(rows, minlength=len(texts)),
        )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every n-gram, one size at a time. Case and whitespace type are ignored."""
    characters, text_indices = code_points(
        [f" {text or ''} ".lower() for text in texts.to_pylist()]
    )
    hashes = characters = np.maximum(characters, ord(" "))
    for size in range(2, NGRAM_SIZES.stop):
        hashes = hashes[:-1] * np.uint32(0x9E3779B1)
        hashes = (hashes ^ (hashes >> 15)) + characters[size - 1 :]
        if size in NGRAM_SIZES:
            within_text = text_indices[: len(hashes)] == text_indices[size - 1 :]
            yield text_indices[size - 1 :][within_text], (
                hashes[within_text] * np.uint32(0x85EBCA6B)
            ) >> (32 - HASH_BITS)


def _sublinear_term_frequencies(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term) pairs, each with 1 + log(count)."""
    keys = np.sort(
        np.concatenate(
            [
                text_indices.astype(np.int64) << HASH_BITS | terms
                for text_indices, terms in occurrences
            ]
        )
    )
    offsets = run_offsets(keys)
    distinct_keys = keys[offsets[:-1]]
    return (
        distinct_keys >> HASH_BITS,
        distinct_keys & (1 << HASH_BITS) - 1,
        1 + np.log(np.diff(offsets), dtype=np.float32),
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's term frequencies over a partition's clean and toxic texts. Doubles avoid rounding error."""
    totals = np.zeros(2 << HASH_BITS)
    for examples in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        rows, ngrams, counts = _sublinear_term_frequencies(
            _hash_ngrams(examples["text"])
        )
        np.add.at(
            totals,
            np.asarray(examples["label"])[rows] << HASH_BITS | ngrams,
            counts.astype(float),
        )
    clean, toxic = totals.reshape(2, -1)
    observed = np.flatnonzero((clean > 0) | (toxic > 0)).astype(np.int32)
    yield pa.record_batch(
        {"ngram": observed, "clean": clean[observed], "toxic": toxic[observed]}
    )


def _log_count_ratios(examples: DataFrame) -> DataFrame:
    """Return the top n-grams by descending G statistic, with the log ratio of their smoothed toxic and clean rates."""
    counts = examples.select("label", "text").mapInArrow(
        _count_ngrams, "ngram int, clean double, toxic double"
    )
    counts = materialise(
        counts.groupBy("ngram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    n_clean, n_toxic = (
        total or 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    class_shares = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    total = col("clean") + col("toxic")
    evidence = sum(
        zeroifnull(col(label) * log(col(label) / (total * share)))
        for label, share in class_shares.items()
    )
    clean_rate, toxic_rate = (
        col(label) / share + _PRIOR_COUNT for label, share in class_shares.items()
    )
    ngram_stats = counts.withColumns(
        {"ratio": log(toxic_rate / clean_rate), "evidence": evidence, "total": total}
    )
    candidates = ngram_stats.filter(
        (col("ratio") > 0) & (col("evidence") >= _MIN_EVIDENCE)
    )
    return candidates.orderBy(desc("evidence"), "ngram").limit(MAX_FEATURES)


def _base_features(n_bytes: Iterable[int]) -> np.ndarray:
    """Return the intercept and log-length features. Length corrects for chance n-gram matches in long texts."""
    log_lengths = np.log1p(np.asarray(n_bytes) / 1000)
    return np.column_stack([np.ones(len(log_lengths)), log_lengths])


def _fit_weights(
    entries: pa.Array,
    ratios: np.ndarray,
    base_features: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    data, offsets = flatten_bytes(entries)
    rows = np.arange(len(base_features)).repeat(
        np.diff(offsets) // _ENTRY_DTYPE.itemsize
    )
    columns = data.view(_ENTRY_DTYPE)["column"]
    values = data.view(_ENTRY_DTYPE)["count"] * ratios[columns]
    return fit_logistic(
        lambda weights: base_features @ weights[:2]
        + np.bincount(rows, weights[2:].take(columns) * values, len(base_features)),
        lambda residuals: np.append(
            residuals @ base_features,
            np.bincount(columns, residuals.take(rows) * values, len(ratios)),
        ),
        targets,
        np.append(1e-3, np.full(len(ratios) + 1, _L2_PENALTY)),
    )
