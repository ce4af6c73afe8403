"""Turn raw documents into packed training sequences: filter, deduplicate documents and passages, mix and pack.

Each stage reads the output of the previous one. All but the last preserve the input schema, including
any extra columns, and every stage accepts an empty table. See the individual operators for how nulls
and duplicate rows are handled.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from aftercare.cli import main
from aftercare.llm.corpus import (
    SOURCE_WEIGHTS,
    CONTEXT_LENGTH,
    tokenize_with_checksums,
    read_documents,
)
from aftercare.llm.mixing import mix_sources, rotating_weights
from aftercare.llm.near_duplicates import drop_near_duplicates
from aftercare.llm.packing import pack_chunks
from aftercare.llm.quality_rules import keep_passing
from aftercare.llm.repeated_passages import remove_repeats
from aftercare.sources.storage import Output, is_write_complete


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_passing(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 or more words, dropping documents this leaves empty."""
    return remove_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their weights. A document sampled several times yields duplicate rows."""
    return mix_sources(docs, rotating_weights(SOURCE_WEIGHTS)).documents


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk's token ``ids`` with its assigned sequence and offset."""
    return pack_chunks(tokenize_with_checksums(docs), CONTEXT_LENGTH)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages in order, writing each result as Parquet under a new versioned output directory.

    With ``resume``, continue the latest run that completed its first stage, skipping the completed stages.
    """
    output_root, (first_stage, _) = (
        Output.at(spark, output_dir, "corpus_pipeline"),
        STAGES[0],
    )
    output = (
        output_root.latest_version("runs", last_part=first_stage)
        if resume
        else output_root.next_version("runs")
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not is_write_complete(spark, output.path(name)):
            output.table(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(output.path(name))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
