"""Shared loader for the model scores used by the evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators.evaluation import filter_valid_scores
from aftercare.sources.tables import read_table

MODEL_KEY = ("model_name",)


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``model_scores`` rows that are valid for evaluation, without deduplicating rows or encounters."""
    return filter_valid_scores(read_table(spark, data_dir, "model_scores"))
