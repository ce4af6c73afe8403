"""Licence detection: classify each paragraph by licence family and confirm it against reference notices.

Spark ML fits a sparse multinomial logistic regression on word unigrams and bigrams. The weights are
embedded as a literal hash table in one column expression, so the scan needs no shuffle, join or Python UDF.
"""

import json
import operator
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    from_json,
    get,
    inline,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from aftercare.functions.randomness import seeded_uniform
from aftercare.llm.expressions import let, with_struct_fields
from aftercare.llm.fitting import Model, sample_texts
from aftercare.llm.licence_notices import HARD_NEGATIVES, NOTICES
from aftercare.schema import SEED
from aftercare.sources.storage import materialise

UNKNOWN = "unknown"
MAX_BACKGROUND = 2000
VARIANTS_PER_NOTICE = 40
MIN_SIMILARITY = 0.6

# A paragraph ends at a blank line, or at a line break after sentence-ending punctuation.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|\r?\n)"
_TOKEN_PATTERN = r"[a-z0-9À-ɏ]+"
_TOKEN_DROPOUT_RATE = 0.1
_CALIBRATION_FRACTION = 0.25

Notices = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenceModel(Model):
    """Paragraph-level licence family classifier.

    ``weights`` and ``intercepts`` hold a logit for the unknown class, then one for each family in ``notices``.
    ``calibration`` is the slope and intercept that map the top family's margin over the unknown class to
    the log odds that a paragraph declares any licence.
    """

    notices: Notices
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    calibration: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Notices = NOTICES,
        max_background: int = MAX_BACKGROUND,
        seed: int = SEED,
    ) -> "LicenceModel":
        """Train on augmented notices and one paragraph from each of at most ``max_background`` documents.

        The sampled paragraphs serve as examples of the unknown class and as context for some notice variants.
        A quarter of all examples is held out for calibration. If ``docs`` is empty, the notices alone suffice.
        """
        examples = _build_training_examples(docs, notices, max_background, seed)
        examples = materialise(examples.repartition(1).sortWithinPartitions("key"))
        is_holdout = seeded_uniform("key", "calibration", seed) < _CALIBRATION_FRACTION
        sentences = [
            *HARD_NEGATIVES,
            *(
                notice
                for family_notices in notices.values()
                for notice in family_notices
            ),
        ]
        vocabulary = sorted(
            {
                ngram
                for text in sentences
                for ngram in _tokenize_local(text) + _bigrams_local(text)
            }
        )
        vectoriser = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features", binary=True
        )
        train_df = vectoriser.transform(
            examples.filter(~is_holdout).withColumn("ngrams", _ngrams(col("tokens")))
        )
        lr_model = LogisticRegression(
            family="multinomial",
            regParam=3e-4,
            elasticNetParam=0.2,
            standardization=False,
            maxIter=40,
        ).fit(train_df)

        ngram_weights = zip(
            vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
        )
        model = cls(
            notices,
            {ngram: logits for ngram, logits in ngram_weights if any(logits)},
            list(lr_model.interceptVector),
        )
        return cls(
            notices,
            model.weights,
            model.intercepts,
            model._calibrate(examples.filter(is_holdout)),
        )

    def scan(
        self, docs: DataFrame, min_similarity: float = MIN_SIMILARITY
    ) -> DataFrame:
        """Scan each full text and add its ``findings``, confirmed ``licences`` and most probable confirmed ``licence``.

        A finding is a paragraph with at least a 50% chance of declaring a licence. It has a zero-based
        ``paragraph_no``, a ``family``, a ``probability`` and a ``similarity``, the highest fraction of a
        reference notice's bigrams found in the paragraph. It is ``confirmed`` if that is at least
        ``min_similarity``. Texts with no confirmed finding, including null and empty texts, get the licence
        ``unknown``. Ties are broken in favour of the earlier paragraph.
        """

        def classify_paragraph(paragraph: Column, index: Column) -> Column:
            return let(
                _tokenize(paragraph),
                lambda tokens: self._finding(tokens, index, min_similarity),
            )

        def summarise_findings(findings: Column) -> Column:
            confirmed = F.filter(findings, lambda finding: finding["confirmed"])
            best_pos = array_position(
                confirmed["probability"], array_max(confirmed["probability"])
            ).cast("int")
            return struct(
                coalesce(get(confirmed, best_pos - 1)["family"], lit(UNKNOWN)).alias(
                    "licence"
                ),
                sort_array(array_distinct(confirmed["family"])).alias("licences"),
                findings.alias("findings"),
            )

        return with_struct_fields(
            docs,
            let(
                array_compact(
                    transform(_split_paragraphs(col("text")), classify_paragraph)
                ),
                summarise_findings,
            ),
        )

    def _logits(self, tokens: Column) -> Column:
        # Map lookups in Spark are linear scans, so hash the weights into many small maps.
        buckets = [{} for _ in range(2 * len(self.weights) + 1)]
        for ngram, logits in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = logits
        hash_table = _nested_literal(buckets, "array<map<string,array<double>>>")

        def lookup_weights(ngram: Column) -> Column:
            return try_element_at(
                hash_table[(crc32(ngram.cast("binary")) % len(buckets)).cast("int")],
                ngram,
            )

        known_ngrams = array_distinct(
            F.filter(_ngrams(tokens), lambda ngram: lookup_weights(ngram).isNotNull())
        )
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return aggregate(
            known_ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, lookup_weights(ngram), operator.add),
        )

    def _lead(self, logits: Column) -> Column:
        return array_max(F.slice(logits, 2, len(self.notices))) - logits[0]

    def _calibrate(self, examples: DataFrame) -> tuple[float, float]:
        """Fit Platt scaling on held-out examples and return the slope and intercept."""
        margin = let(self._logits(col("tokens")), self._lead)
        margins = examples.select(margin.alias("lead"), signum("label").alias("label"))
        features = VectorAssembler(inputCols=["lead"], outputCol="features").transform(
            materialise(margins)
        )
        lr_model = LogisticRegression(regParam=1e-4, maxIter=15).fit(features)
        return float(lr_model.coefficients[0]), lr_model.intercept

    def _finding(
        self, tokens: Column, paragraph_no: Column, min_similarity: float
    ) -> Column:
        notice_bigrams = [
            list(map(_bigrams_local, notices)) for notices in self.notices.values()
        ]
        slope, intercept = self.calibration

        def build_finding(logits: Column) -> Column:
            log_odds = slope * self._lead(logits) + intercept
            family_logits = F.slice(logits, 2, len(self.notices))
            max_logit = array_max(family_logits)
            family_index = array_position(family_logits, max_logit).cast("int") - 1
            softmax_denominator = aggregate(
                family_logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            similarity = _max_bigram_similarity(
                tokens,
                _nested_literal(notice_bigrams, "array<array<array<string>>>")[
                    family_index
                ],
            )
            finding = struct(
                paragraph_no.alias("paragraph_no"),
                _nested_literal(list(self.notices), "array<string>")[
                    family_index
                ].alias("family"),
                (1 / (1 + exp(-log_odds)) / softmax_denominator).alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
            )
            return when(log_odds >= 0, finding)

        return let(self._logits(tokens), build_finding)


def _build_training_examples(
    docs: DataFrame, notices: Notices, max_background: int, seed: int
) -> DataFrame:
    """Return rows of ``key``, ``tokens`` and ``label`` (0 for unknown, otherwise the one-based family index)."""
    notice_bigrams = _nested_literal(
        [_bigrams_local(text) for texts in notices.values() for text in texts],
        "array<array<string>>",
    )
    paragraphs = _split_paragraphs(col("text"))
    random_paragraph = paragraphs[
        (seeded_uniform("doc_id", "paragraph", seed) * size(paragraphs)).cast("int")
    ]
    sample = sample_texts(
        docs, docs.select("doc_id"), max_background, "background", seed
    )
    background = materialise(
        sample.select(
            xxhash64("doc_id").alias("key"), _tokenize(random_paragraph).alias("tokens")
        )
    )
    background = background.filter(
        _max_bigram_similarity(col("tokens"), notice_bigrams) < MIN_SIMILARITY / 2
    )

    labelled = [
        {"label": label, "tokens": _tokenize_local(sentence)}
        for label, sentences in enumerate([HARD_NEGATIVES, *notices.values()])
        for sentence in sentences
    ]
    sentence = inline(
        _nested_literal(labelled, "array<struct<label:int,tokens:array<string>>>")
    )
    variants = (
        docs.sparkSession.range(VARIANTS_PER_NOTICE, numPartitions=1)
        .toDF("variant")
        .select("variant", sentence)
    )
    # Even-numbered variants get a corpus paragraph appended as context.
    variant = (pmod("key", lit(VARIANTS_PER_NOTICE // 2)) * 2).alias("variant")
    contexts = background.groupBy(variant).agg(min_by("tokens", "key").alias("around"))
    variants = variants.join(contexts, "variant", "left").withColumn(
        "key", xxhash64("variant", "tokens")
    )

    # Randomly drop tokens shared by several families, so the model relies on all the discriminative ones.
    family_vocabs = [
        {token for text in texts for token in _tokenize_local(text)}
        for texts in notices.values()
    ]
    common_tokens = sorted(
        token
        for token in set().union(*family_vocabs)
        if sum(token in vocab for vocab in family_vocabs) > 3
    )

    def should_keep_token(token: Column, index: Column) -> Column:
        return ~token.isin(common_tokens) | (
            seeded_uniform(xxhash64("key", index), "dropped", seed)
            >= _TOKEN_DROPOUT_RATE
        )

    augmented_tokens = concat(
        F.filter("tokens", should_keep_token), coalesce("around", array())
    )
    return variants.select("key", augmented_tokens.alias("tokens"), "label").union(
        background.withColumn("label", lit(0))
    )


def _nested_literal(value, data_type: str) -> Column:
    """Build a nested literal from JSON, so the whole value is passed to Spark in one call."""
    return from_json(lit(json.dumps(value)), data_type)


def _split_paragraphs(text: Column) -> Column:
    return split(coalesce(text, lit("")), _PARAGRAPH_END_PATTERN)


def _tokenize(paragraph: Column) -> Column:
    return regexp_extract_all(lower(paragraph), lit(_TOKEN_PATTERN), 0)


def _bigrams(tokens: Column) -> Column:
    return transform(
        F.slice(tokens, 2, size(tokens)),
        lambda next_token, i: concat(tokens[i], lit(" "), next_token),
    )


def _ngrams(tokens: Column) -> Column:
    return concat(tokens, _bigrams(tokens))


def _max_bigram_similarity(tokens: Column, notice_bigrams: Column) -> Column:
    def max_containment(bigrams: Column) -> Column:
        return array_max(
            transform(
                notice_bigrams,
                lambda notice: size(array_intersect(notice, bigrams)) / size(notice),
            )
        )

    return let(_bigrams(tokens), max_containment)


def _tokenize_local(sentence: str) -> list[str]:
    return re.findall(_TOKEN_PATTERN, sentence.lower())


def _bigrams_local(sentence: str) -> list[str]:
    return sorted(set(map(" ".join, pairwise(_tokenize_local(sentence)))))
