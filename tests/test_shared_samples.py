"""Tests that resampling modes sharing a training sample preprocess it only once."""

from aftercare.models import forest_study
from aftercare.models.forest_study import TrainingSample, rebalance
from aftercare.session import map_concurrently


def test_concurrent_modes_assign_row_numbers_once_per_sample(spark, monkeypatch):
    df = spark.range(60).selectExpr(
        "id AS encounter_id", "id AS age", "int(id % 5 = 0) AS y", "1 + id % 2 n_copies"
    )
    modes = ["sobremuestreo", "submuestreo"]
    original_number_copies = forest_study.number_copies
    calls = []
    monkeypatch.setattr(
        forest_study,
        "number_copies",
        lambda *args: calls.append(1) or original_number_copies(*args),
    )

    def resample_all_modes(source) -> list:
        calls.clear()
        return map_concurrently(
            spark,
            lambda mode: sorted(rebalance(source, mode, ["age"]).collect()),
            modes,
        )

    assert (
        resample_all_modes(df) == resample_all_modes(TrainingSample(df))
        and len(calls) == 1
    )
