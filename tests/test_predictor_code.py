"""Tests that Spark's generated code for the predictors stays under the JVM's JIT method size limit."""

import re

import pytest

from aftercare.models.forest import Encoding
from aftercare.operators.cohort import build_cohort
from aftercare.operators.features import forest_predictors, logistic_predictors
from aftercare.schema import ID_COLUMNS, TEXT_COLUMNS

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("predictors", [logistic_predictors, forest_predictors])
def test_predictor_codegen_stays_under_jit_limit(spark, tmp_path, capsys, predictors):
    columns = [
        *(f"id AS {name}" for name in ID_COLUMNS),
        *(f"string(id) AS `{name}`" for name in TEXT_COLUMNS),
    ]
    spark.range(3).selectExpr(*columns).write.parquet(
        path := str(tmp_path / "encounters")
    )
    predictors(build_cohort(spark.read.parquet(path))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_codegen_for_many_categorical_columns_stays_under_jit_limit(
    spark, tmp_path, capsys
):
    encoding = Encoding(["id"], {f"text_{number}": ["0", "1"] for number in range(50)})
    categorical_exprs = [f"string(id) AS {name}" for name in encoding.categories]
    spark.range(3).selectExpr("id", *categorical_exprs).write.parquet(
        path := str(tmp_path / "rows")
    )
    df = spark.read.parquet(path)
    encoded_df = df.select(encoding.features(df))
    encoded_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
    assert sorted(row.features for row in encoded_df.collect()) == [
        [0] * 51,
        [1] * 51,
        [2] + [-1] * 50,
    ]
