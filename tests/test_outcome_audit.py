"""Tests for auditing worklists against an arbitrarily large outcome table."""

from aftercare.operators.worklists import audit_worklist_outcomes


def test_outcomes_are_not_broadcast(spark):
    worklists_df = spark.range(10).selectExpr(
        "id AS encounter_id", "1 AS unit_id", "id < 4 AS covered"
    )
    outcomes_df = spark.range(16).selectExpr(
        "id % 8 AS encounter_id", "int(id % 2) AS y"
    )
    audit_df = audit_worklist_outcomes(worklists_df, outcomes_df)
    assert audit_df.collect() == [(1, 10, 8, 4, 4, 2, 0.5, 0.5, 1.0)]
    assert "Broadcast" not in audit_df._jdf.queryExecution().executedPlan().toString()
