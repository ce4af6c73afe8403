"""Corpus loading and the production settings shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from aftercare.llm.tokens import tokenize_into_chunks
from aftercare.sources.storage import get_path_size_bytes
from aftercare.sources.tables import read_table, get_table_path

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)

_REPARTITION_SIZE_RANGE = range(1 << 20, 64 << 20)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. A single 1-64 MiB file, which one task would read, is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and get_path_size_bytes(spark, get_table_path(data_dir, "documents"))
        in _REPARTITION_SIZE_RANGE
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks with an ``ids_crc32`` checksum. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(docs, tokenizer_file, CONTEXT_LENGTH, EOS_TOKEN_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
