"""Tests that corpus jobs save their models and that saved models give consistent results on later batches."""

import json

import numpy as np
import pyarrow.parquet as pq

from fleetgauge.cli import main
from fleetgauge.llm.jobs import (
    JOBS,
    audit_draw,
    extend_whitening,
    filter_by_quality,
    resample_to_target,
    whiten_embeddings,
)
from fleetgauge.llm.queries import benchmark_like_draw
from tests.llm.documents import document, document_table, random_text
from tests.support import read_rows, collect_sorted


def first_rows(shared_dir, table_name, output_dir):
    """Write the first 100 rows of one table to a new directory, with no training data, and return its path."""
    output_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{shared_dir}/{table_name}.parquet")[:100],
        output_dir / f"{table_name}.parquet",
    )
    return str(output_dir)


def read_doc_ids(directory, table_name="documents"):
    return sorted(row["doc_id"] for row in read_rows(directory, table_name))


def test_quality_filter_accounts_for_all_documents_and_records_rejection_reasons(
    spark, shared_dir, tmp_path
):
    model = filter_by_quality(spark, shared_dir, f"{tmp_path}/all")
    kept_ids = read_doc_ids(tmp_path / "all")
    rejected_rows = read_rows(tmp_path / "all", "rejected")
    assert sorted(
        kept_ids + read_doc_ids(tmp_path / "all", "rejected")
    ) == read_doc_ids(shared_dir)
    assert (
        rejected_rows
        and all(row["score"] < 0.3 for row in rejected_rows)
        and any(row["objections"] for row in rejected_rows)
    )

    batch_dir = first_rows(shared_dir, "documents", tmp_path / "later")
    assert (
        filter_by_quality(
            spark, batch_dir, f"{tmp_path}/some", model_dir=f"{tmp_path}/all"
        )
        == model
    )
    assert read_doc_ids(tmp_path / "some") == sorted(
        set(kept_ids) & set(read_doc_ids(batch_dir))
    )

    main(
        ["audit-quality-rules", shared_dir, f"{tmp_path}/all", f"{tmp_path}/audit"],
        JOBS,
    )
    assert [row["weight"] for row in read_rows(tmp_path / "audit", "rules")] == list(
        model.weights
    )
    n_kept_by_threshold = {
        row["threshold"]: row["n_kept"]
        for row in read_rows(tmp_path / "audit", "thresholds")
    }
    labelled_ids = {
        row["doc_id"]
        for row in read_rows(shared_dir, "labels")
        if row["quality"] is not None
    }
    assert n_kept_by_threshold[0.3] == len(labelled_ids & set(kept_ids))


def test_saved_whitening_model_maps_new_batch_to_same_space(
    spark, shared_dir, tmp_path
):
    whiten_embeddings(spark, shared_dir, f"{tmp_path}/all", n_components=5)
    batch_dir = first_rows(shared_dir, "embeddings", tmp_path / "later")
    main(
        [
            "whiten-embeddings",
            batch_dir,
            f"{tmp_path}/some",
            "--model-dir",
            f"{tmp_path}/all",
        ],
        JOBS,
    )
    baseline_by_id = {
        row["vec_id"]: row["whitened"]
        for row in read_rows(tmp_path / "all", "embeddings")
    }
    diffs = [
        np.subtract(row["whitened"], baseline_by_id[row["vec_id"]])
        for row in read_rows(tmp_path / "some", "embeddings")
    ]
    assert np.shape(diffs) == (100, 5) and np.abs(diffs).max() < 1e-12

    extended_model = extend_whitening(
        spark, batch_dir, f"{tmp_path}/all", f"{tmp_path}/extended"
    )
    distinct_vectors = [
        {tuple(row["embedding"]) for row in read_rows(directory, "embeddings")}
        for directory in (shared_dir, batch_dir)
    ]
    covariance = np.cov(
        np.transpose([*distinct_vectors[0], *distinct_vectors[1]]), bias=True
    )
    assert np.abs(extended_model.moments.covariance - covariance).max() < 1e-12
    assert (tmp_path / "extended/model.json").read_text() == extended_model.to_json()


def test_resampled_corpus_matches_reported_sample(spark, shared_dir, tmp_path):
    model = resample_to_target(spark, shared_dir, f"{tmp_path}/tenth", 10)
    sampled_ids = collect_sorted(
        benchmark_like_draw(spark, shared_dir).dropna(subset="rank"), "doc_id"
    )
    assert list(zip(read_doc_ids(tmp_path / "tenth"))) == sampled_ids
    assert (
        resample_to_target(
            spark, shared_dir, f"{tmp_path}/fifth", 20, model_dir=f"{tmp_path}/tenth"
        )
        == model
    )
    assert set(read_doc_ids(tmp_path / "tenth")) < set(read_doc_ids(tmp_path / "fifth"))


def test_audit_reports_lower_divergence_for_sample_than_corpus(spark, tmp_path):
    rows = [
        document(n, random_text(f"corpus {n}", 200, lang))
        for n, lang in enumerate(["aa", "bb", "cc", "dd"] * 100)
    ]
    target_rows = [document(n, random_text(n, 200, "bb")) for n in range(100)]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    pq.write_table(document_table(target_rows), tmp_path / "benchmark.parquet")
    resample_to_target(spark, str(tmp_path), f"{tmp_path}/drawn", 25)
    divergences = audit_draw(
        spark, str(tmp_path), f"{tmp_path}/drawn", f"{tmp_path}/audit"
    )
    assert 0 < divergences["drawn"] < divergences["corpus"] / 2
    assert json.loads((tmp_path / "audit/divergence.json").read_text()) == divergences
