"""Tests for the built-in corpus jobs and the pipeline, using sample and empty tables."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from oddsloom.cli import get_module_jobs
from oddsloom.llm import jobs, jobs_sql
from oddsloom.llm.batches import arrow_schema
from oddsloom.llm.inputs import TABLE_SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_personal_data import naive_spans
from tests.llm.test_token_files import reference_token_ids
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    prefetch_test_results,
    read_input_rows,
)

JOBS = {**get_module_jobs(jobs), "pipeline": corpus_pipeline.run}


def stated(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.quality_verdicts, jobs_sql.BASE_QUALITY_MEASURES),
        (jobs.chat_audit, jobs_sql.CHAT_AUDIT),
    ],
    ids=["near_duplicates", "quality_verdicts", "chat_audit"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    expected = stated(sample_dir, statement)
    assert_same_rows(job(spark, sample_dir).select(expected.column_names), expected)


def test_url_verdicts_apply_rules_then_fall_back_to_host_keywords(spark, sample_dir):
    def classify_by_keywords(host):
        return (
            "block"
            if set(re.findall("[a-z]+", host)) & set(jobs.UNWANTED_HOST_WORDS)
            else "allow"
        )

    expected = [
        (*list(row.values())[:4], row["verdict"] or classify_by_keywords(row["host"]))
        for row in stated(sample_dir, jobs_sql.URL_RULE_MATCHES).to_pylist()
    ]
    assert_same_rows(jobs.url_verdicts(spark, sample_dir).drop("score"), expected)


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    scores = collect_by_id(jobs.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in read_input_rows(sample_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scores[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_contamination_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    items = [item["text"].upper() for item in read_input_rows(sample_dir, "benchmark")]
    texts = {
        doc["doc_id"]: doc["text"].upper()
        for doc in read_input_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.contamination(spark, sample_dir).select("doc_id", "contaminated"), expected
    )


def test_personal_data_includes_all_verified_spans_and_ignores_plain_prose(
    spark, sample_dir
):
    results = collect_by_id(jobs.personal_data(spark, sample_dir))
    assert not any("name:" in row.spans for row in results.values())
    for doc in read_input_rows(sample_dir, "documents"):
        row, spans = results[doc["doc_id"]], [
            ":".join(map(str, span)) for span in naive_spans(doc["text"])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) and (
            re.search(r"\d", doc["text"]) or not row.spans
        )


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "an id and nulls"])
def n_rows(request):
    return request.param


@pytest.fixture(scope="module")
def runs_on_nothing(request, spark, tmp_path_factory, n_rows):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        pa_schema = arrow_schema(schema)
        pq.write_table(
            pa.Table.from_pylist([{pa_schema.names[0]: 1}] * n_rows, pa_schema),
            data_dir / f"{name}.parquet",
        )

    def run_job(name):
        result_df = JOBS[name](spark, str(data_dir))
        return get_physical_plan(result_df), result_df.collect()

    yield from prefetch_test_results(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_empty_or_null_inputs_give_expected_row_count(runs_on_nothing, n_rows, name):
    plan, rows = runs_on_nothing[name].result()
    assert len(rows) == (
        0 if name in ("pipeline", "whitened_embeddings", "warc_files") else n_rows
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    item = generate_text(-1, 30)
    clean = [
        (
            seed,
            generate_text(seed + 2, 150),
            "en",
            ("hot", "hot", "hot", "hot", None)[seed % 5],
        )
        for seed in range(100)
    ]
    # Deliberately low-quality, duplicated and contaminated documents.
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (220, generate_text(220, 150).replace(" ", "$$$ ")),
    ]
    duplicates = [
        (300, clean[0][1]),
        (301, replace_random_words(clean[1][1], 0, 2)),
        clean[2],
        (None, generate_text(302, 150)),
    ]
    contaminated = [(400, f"{generate_text(400, 30_000)} {item}")]
    documents(spark, clean + low_quality + duplicates + contaminated).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    packed = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )

    def read_stage_doc_ids(stage):
        parts = [
            pq.read_table(part)
            for part in sorted(Path(tmp_path, "out", stage).glob("part-*"))
        ]
        assert all(
            part.schema.equals(arrow_schema(TABLE_SCHEMAS["documents"]))
            for part in parts
        )
        return [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()]

    expected_by_stage = {
        "quality_rules": clean + duplicates + contaminated,
        "near_duplicates": clean + contaminated,
        "decontamination": clean,
    }
    for stage, rows in expected_by_stage.items():
        assert sorted(read_stage_doc_ids(stage), key=str) == sorted(
            (row[0] for row in rows), key=str
        )
    mixed_ids = read_stage_doc_ids("mixing")
    assert (
        sum(doc_id % 5 == 4 for doc_id in mixed_ids) == 20
        and 60 < len(mixed_ids) < 90
        and mixed_ids != sorted(mixed_ids)
    )
    assert [row.doc_id for row in packed] == mixed_ids
    checksums = [
        zlib.crc32(
            np.array([*reference_token_ids(clean[doc_id][1]), 2], "<u4").tobytes()
        )
        for doc_id in mixed_ids
    ]
    assert [row.ids_crc32 for row in packed] == checksums

    # Simulate an interruption in the last stage. Corrupt the input too, so that no earlier stage can be rerun.
    for output_dir in ("token_files", "tokens/shards"):
        Path(tmp_path, "out", output_dir, "_SUCCESS").unlink()
    for part in tmp_path.glob("documents.parquet/part-*"):
        part.write_bytes(b"spoilt")
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("start")
        .collect()
        == packed
    )
    assert corpus_pipeline.resolve_token_folder(spark, str(tmp_path / "out")).endswith(
        "tokens-2"
    )
