"""Tests for licence detection, including paraphrased notices not seen in training."""

import random

import pytest
from pyspark.sql.functions import lit

from aftercare.llm.licence_notices import NOTICES
from aftercare.llm.licences import LicenceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    save_and_reload,
)

# Synthetic licence notices and negative examples, mapped to the expected licence family.
PARAPHRASED_LICENCES = {
    "This little library is RELEASED under the MIT license, see the file.": "MIT",
    "This program is licensed under the GNU General\nPublic License, version 2 or later.": "GPL",
    "The bindings are licensed under the GNU Lesser General Public License v3.": "LGPL",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "(c) 2031 Nobody Ltd. All Rights Reserved": "proprietary",
    "Her pilot license expired, so the rights to the route went to another.": "unknown",
    "Tables are reserved for the general public under the arcade.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    rng = random.Random(1)
    return LicenceModel.fit(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *NOTICES["MIT"],
                *(generate_text(rng, 80) for _ in range(500)),
            ],
        )
    )


def test_classifies_known_and_paraphrased_notices(spark, model):
    rng = random.Random(2)
    expected = PARAPHRASED_LICENCES | {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    texts = [
        f"{generate_text(rng, 60)}.\n{notice}\n\n{generate_text(rng, 20)}"
        for notice in expected
    ]
    results = collect_by_doc_id(model.scan(documents(spark, texts)))
    assert {
        notice: results[doc_id].licence for doc_id, notice in enumerate(expected)
    } == expected
    assert all(
        0 < finding.probability <= 1
        for row in results.values()
        for finding in row.findings
    )


def test_scan_has_no_false_positives_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    long_text = f"All rights reserved.\n{generate_text(rng, 40_000)}.\nReleased under the BSD License."
    docs = documents(
        spark,
        [long_text, *EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(50))],
    )
    results = collect_by_doc_id(model.scan(docs.withColumn("findings", lit("mine"))))
    assert results.pop(0).licences == ["BSD", "proprietary"]
    assert {(row.licence, len(row.findings)) for row in results.values()} == {
        ("unknown", 0)
    }


def test_prediction_without_known_phrase_is_unconfirmed(spark, model):
    (row,) = model.scan(
        documents(spark, ["Apache 2.0 SPDX: version licensed ASF"])
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("Apache", False)
    ] and row.licence == "unknown"


def test_scan_plan_has_no_shuffle_or_python_udf(spark, model, capsys):
    model.scan(spark.range(3).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_fits_on_builtin_notices_when_corpus_is_empty(spark):
    notices_only_model = save_and_reload(spark, LicenceModel.fit(documents(spark, [])))
    assert notices_only_model.scan(documents(spark, [])).collect() == []
    assert (
        notices_only_model.scan(documents(spark, NOTICES["MPL"][:1])).first().licence
        == "MPL"
    )
