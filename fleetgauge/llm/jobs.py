"""Batch jobs that filter, whiten or resample an input directory and persist the model they used.

Each job writes its model to ``model.json`` in the output directory. Passing a previous output as ``model_dir`` skips
fitting and applies the saved model to the new rows. The audit jobs report on these outputs.
"""

import json
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from fleetgauge.llm.corpus import (
    PassthroughColumns,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    stage,
)
from fleetgauge.llm.importance import (
    MIN_WORDS,
    SEED,
    HashedNgramFeatures,
    ImportanceModel,
    kl_divergence,
    fit_importance,
    resample,
)
from fleetgauge.llm.quality import (
    MAX_EXAMPLES,
    THRESHOLD,
    fit_quality_model,
    score_quality,
)
from fleetgauge.llm.quality_audit import rule_report, threshold_report
from fleetgauge.llm.rule_ensemble import RuleEnsemble
from fleetgauge.llm.whitening import Whitening, fit_whitening, update_whitening, whiten
from fleetgauge.sources.filesystem import FileSystemClient

Model = TypeVar("Model", RuleEnsemble, Whitening, ImportanceModel)


def filter_by_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    threshold: float = THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> RuleEnsemble:
    """Keep the documents classified as high quality by a rule ensemble trained on ``labels``.

    The rest are written to ``rejected.parquet`` with their score and rejection reasons.
    """
    docs = read_documents(spark, input_dir)

    def fit() -> RuleEnsemble:
        return fit_quality_model(docs, read_labels(spark, input_dir), max_examples)

    model = _load_or_fit_model(spark, RuleEnsemble, fit, model_dir, output_dir)
    passthrough = PassthroughColumns(docs)
    scored = stage(
        score_quality(docs.select(*passthrough.hidden, "text"), model, threshold).drop(
            "text"
        )
    )
    scored.where("predicted = 1").select(passthrough.restored).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    reason_cols = ["score", "objections"]
    input_cols = [
        column
        for name, column in zip(passthrough.aliases, passthrough.restored)
        if name.lower() not in reason_cols
    ]
    scored.where("predicted = 0").select(*input_cols, *reason_cols).write.parquet(
        f"{output_dir}/rejected.parquet"
    )
    return model


def audit_quality_rules(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> None:
    """Write each saved rule's support on the documents, and each threshold's precision and recall on ``labels``."""
    docs = read_documents(spark, input_dir)
    model = _stored(spark, RuleEnsemble, model_dir)
    rule_report(docs, model).write.parquet(f"{output_dir}/rules.parquet")
    threshold_report(docs, read_labels(spark, input_dir), model).write.parquet(
        f"{output_dir}/thresholds.parquet"
    )


def whiten_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    n_components: int | None = None,
) -> Whitening:
    """Add a ``whitened`` column to the embeddings. Vectors are deduplicated for fitting."""
    embeddings = read_embeddings(spark, input_dir)

    def fit() -> Whitening:
        return fit_whitening(
            stage(embeddings.select("embedding").distinct()), n_components=n_components
        )

    model = _load_or_fit_model(spark, Whitening, fit, model_dir, output_dir)
    whiten(embeddings, model).write.parquet(f"{output_dir}/embeddings.parquet")
    return model


def extend_whitening(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    n_components: int | None = None,
) -> Whitening:
    """Incrementally update a saved model with the distinct new embeddings, without rereading earlier data."""

    def fit() -> Whitening:
        distinct_embeddings = stage(
            read_embeddings(spark, input_dir).select("embedding").distinct()
        )
        return update_whitening(
            _stored(spark, Whitening, model_dir),
            distinct_embeddings,
            n_components=n_components,
        )

    return _load_or_fit_model(spark, Whitening, fit, None, output_dir)


def resample_to_target(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    percent: float,
    model_dir: str | None = None,
    longest_run: int = 1,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> ImportanceModel:
    """Sample a percentage of the documents to match the text distribution of ``benchmark``."""
    docs = read_documents(spark, input_dir)

    def fit() -> ImportanceModel:
        return fit_importance(
            docs, read_benchmark(spark, input_dir), HashedNgramFeatures(longest_run)
        )

    model = _load_or_fit_model(spark, ImportanceModel, fit, model_dir, output_dir)
    resample(docs, model, percent, min_words, seed).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return model


def audit_draw(
    spark: SparkSession, input_dir: str, drawn_dir: str, output_dir: str
) -> dict[str, float]:
    """Write the KL divergence against ``benchmark`` for both the full corpus and the sample."""
    target = read_benchmark(spark, input_dir)
    features = _stored(spark, ImportanceModel, drawn_dir).features
    paths = {"corpus": input_dir, "drawn": drawn_dir}
    divergences = {
        name: kl_divergence(read_documents(spark, path), target, features)
        for name, path in paths.items()
    }
    FileSystemClient(spark, output_dir).publish_text(
        f"{output_dir}/divergence.json", json.dumps(divergences)
    )
    return divergences


JOBS = (
    filter_by_quality,
    audit_quality_rules,
    whiten_embeddings,
    extend_whitening,
    resample_to_target,
    audit_draw,
)


def _stored(spark: SparkSession, model_cls: type[Model], model_dir: str) -> Model:
    return model_cls.from_json(
        FileSystemClient(spark, model_dir).read_text(f"{model_dir}/model.json")
    )


def _load_or_fit_model(
    spark: SparkSession,
    model_cls: type[Model],
    fit: Callable[[], Model],
    model_dir: str | None,
    output_dir: str,
) -> Model:
    model = _stored(spark, model_cls, model_dir) if model_dir else fit()
    FileSystemClient(spark, output_dir).publish_text(
        f"{output_dir}/model.json", model.to_json()
    )
    return model
