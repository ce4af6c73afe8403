"""End-to-end tests for the corpus pipeline and for the queries on full tables."""

import os
import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from aftercare.llm import queries, reference_sql
from aftercare.operators import joins
from aftercare.sources.tables import read_table
from tests.executor_loss import assert_recovers_from_shuffle_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(60)]
    unique_text = generate_text(rng, 150)
    texts = [
        *clean_texts,
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        f"{unique_text} new {' '.join(words(clean_texts[2])[:70])}",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumns(
        {name: lit("mine") for name in ("kept", "size", "length", "document")}
    )
    docs = docs.union(docs.filter("doc_id = 5")).withColumn(
        "source", nullif("source", lit("s2"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/runs/000001/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered_ids, doc_dedup_ids, passage_dedup_ids, mixed_ids = (
        [row.doc_id for row in df.orderBy("doc_id").collect()] for df in stage_dfs
    )
    assert filtered_ids == sorted(
        [*range(63), 5]
    ) and doc_dedup_ids == passage_dedup_ids == [*range(60), 62]
    assert collect_by_doc_id(stage_dfs[2])[62].text == f"{unique_text} new"
    assert set(mixed_ids) < set(passage_dedup_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    )
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        mixed_ids
    )
    assert all(
        chunk.ids_crc32 == zlib.crc32(chunk.ids) and len(chunk.ids) == 4 * chunk.length
        for chunk in chunks
    )


def test_output_is_unchanged_after_shuffle_loss(spark, tmp_path, like_a_cluster):
    rng = random.Random(2)
    clean_texts = [generate_text(rng, rng.randrange(60, 900)) for _ in range(80)]
    near_duplicates = [
        apply_random_edits(rng, text, 1) for text in clean_texts[:20] * 2
    ]
    overlapping_texts = [
        f"{generate_text(rng, 200)} {' '.join(words(text)[:60])}"
        for text in clean_texts[20:40]
    ]
    documents(spark, clean_texts + near_duplicates + overlapping_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_recovers_from_shuffle_loss(
        spark, lambda: corpus_pipeline.run(spark, str(tmp_path))
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_with_filters(
        first_filter: str, second_filter: str, resume: bool
    ) -> list[int]:
        stages = [
            ("a", lambda _, docs, __: docs.filter(first_filter)),
            ("b", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            collect_by_doc_id(
                corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume)
            )
        )

    documents(spark, ["text"] * 4).write.parquet(f"{tmp_path}/documents.parquet")
    failing_filter = "if(doc_id = 2, raise_error('stopped'), true)"
    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters("doc_id > 0", failing_filter, resume=False)
    assert run_with_filters(failing_filter, "doc_id < 3", resume=True) == [1, 2]
    assert run_with_filters("true", "true", resume=False) == [0, 1, 2, 3]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.quality_rule_verdicts,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    expected = conn.sql(getattr(reference_sql, query.__name__.upper())).fetchall()
    assert sorted(map(tuple, query(spark, data_dir).collect())) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "table", "agreement", "least"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_classifier_meets_minimum_accuracy_on_held_out_documents(
    spark, data_dir, query, table, agreement, least
):
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({agreement}))").first()[0] >= least
