"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, crc32, lit

from aftercare.llm.corpus import (
    SOURCE_WEIGHTS,
    CONTEXT_LENGTH,
    tokenize_with_checksums,
    read_documents,
)
from aftercare.llm.hamming_search import hamming_knn, binary_quantize
from aftercare.llm.language import LanguageModel
from aftercare.llm.licences import LicenceModel
from aftercare.llm.mixing import mix_sources, rotating_weights
from aftercare.llm.near_duplicates import find_near_duplicate_groups
from aftercare.llm.packing import pack_chunks
from aftercare.llm.quality_classifier import QualityModel
from aftercare.llm.quality_rules import BASE_RULES, apply_rules
from aftercare.llm.repeated_passages import mark_repeats
from aftercare.llm.toxicity import ToxicityModel
from aftercare.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, returning every document."""
    return mark_repeats(read_documents(spark, data_dir).select("doc_id", "text"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the position of each document chunk."""
    return pack_chunks(
        tokenize_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        CONTEXT_LENGTH,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking texts whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and rule violations. ``base_failed`` flags texts that are too short or repetitive."""
    verdicts = apply_rules(read_documents(spark, data_dir).select("doc_id", "text"))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    measure_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select(
        "doc_id",
        *measure_cols,
        base_failed,
        "kept",
        array_join("broken_rules", ",").alias("reasons")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using those labelled good as positive examples. A third of the documents is held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    trusted = read_table(spark, data_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    return _predictions(
        QualityModel.fit(docs.filter(~held_out), trusted).score(docs), held_out
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every twentieth embedding, find the ``k`` nearest of all embeddings by Hamming distance between their sign bits."""
    codes = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", binary_quantize("embedding"))
        .toDF("id", "code")
    )
    return hamming_knn(codes, codes.filter("id % 20 = 0"), k)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching paragraphs."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return LicenceModel.fit(docs).scan(docs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights cycling through 1, 2 and 3 and a cap of three epochs."""
    return mix_sources(
        read_documents(spark, data_dir), rotating_weights(SOURCE_WEIGHTS)
    ).draws


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A fifth of the documents is held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    return _predictions(ToxicityModel.fit(docs, labels).score(docs), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, setting ``rejected`` if the margin is too small. A fifth of the documents is held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    rejected = (col("language") != col("closest_language")).alias("rejected")
    predicted = col("closest_language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted, "score", "margin", rejected
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _predictions(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
