"""Audit reports for the quality model: per-rule impact on a corpus, and per-threshold precision and recall.

Both reports aggregate a fixed number of counts in one scan, so each task emits one row regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import text_or_empty
from fleetgauge.llm.quality import score_quality
from fleetgauge.llm.rule_ensemble import Rule, RuleEnsemble, evaluate_rule
from fleetgauge.llm.text_statistics import text_statistics
from fleetgauge.plans.joins import null_safe_join

THRESHOLDS = tuple(step / 20 for step in range(1, 20))
_RULES_SCHEMA = "array<struct<rule: string, weight: double, n_documents: bigint, support: double, importance: double>>"


def rule_report(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each ``rule`` with its ``weight``, match count (``n_documents``) and match rate (``support``).

    ``importance`` is the standard deviation of the rule's contribution to the log-odds (Friedman and Popescu, 2008).
    It is computed over all documents, so it reveals drift between the corpus and the labelled sample. Null texts are
    treated as empty, and rows are not deduplicated. Support and importance are null for empty input.
    """

    def build_rule_metrics(rule: Rule, weight: float) -> Column:
        n_matched = F.count_if(evaluate_rule(rule, F.col("statistics")))
        support = F.try_divide(n_matched, F.count("*"))
        importance = abs(weight) * F.sqrt(support * (1 - support))
        return F.struct(
            F.lit(" and ".join(map(str, rule))),
            F.lit(weight),
            n_matched,
            support,
            importance,
        )

    with_stats = docs.select(
        F.explode_outer(F.array(text_statistics(text_or_empty()))).alias("statistics")
    )
    metrics = F.array(*map(build_rule_metrics, model.rules, model.weights)).cast(
        _RULES_SCHEMA
    )
    return with_stats.agg(metrics.alias("lines")).select(F.inline("lines"))


def threshold_report(
    docs: DataFrame,
    labels: DataFrame,
    model: RuleEnsemble,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Return the number of labelled documents kept (``n_kept``), ``precision`` and ``recall`` per ``threshold``.

    Pass held-out labels. They are handled as in training: null ids and quality values other than 0 and 1 are
    ignored, duplicate labels count once, and conflicting labels both count. A ratio with a zero denominator is null.
    Scores are shuffled, but text is not.
    """
    if not thresholds:
        raise ValueError("there must be at least one threshold")

    def build_threshold_metrics(threshold: float) -> Column:
        is_kept = F.col("score") >= threshold
        is_positive = F.col("quality") == 1
        n_kept = F.count_if(is_kept)
        n_true_positives = F.count_if(is_kept & is_positive)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            n_kept.alias("n_kept"),
            F.try_divide(n_true_positives, n_kept).alias("precision"),
            F.try_divide(n_true_positives, F.count_if(is_positive)).alias("recall"),
        )

    doc_id = F.col("doc_id").cast("long")
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1) & doc_id.isNotNull())
        .select(doc_id, "quality")
        .distinct()
    )
    scores = score_quality(docs.select(doc_id, "text"), model).select("doc_id", "score")
    metrics = F.array(*map(build_threshold_metrics, thresholds))
    return (
        null_safe_join(scores, valid_labels, ["doc_id"])
        .agg(metrics.alias("lines"))
        .select(F.inline("lines"))
    )
