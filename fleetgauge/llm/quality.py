"""A document quality classifier built from a few interpretable rules over text statistics.

Only fitting runs in Python, on a bounded sample of statistics. Scoring is a single JVM scan with no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import PassthroughColumns, text_or_empty
from fleetgauge.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from fleetgauge.llm.text_statistics import STATISTIC_NAMES, text_statistics
from fleetgauge.plans.picking import validate_limit

MAX_EXAMPLES = 20_000
# Below 0.5 because dropping a good document costs more than keeping a bad one.
THRESHOLD = 0.3
_OUTPUT_COLUMNS = ("score", "predicted", "objections")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 30,
    depth: int = 3,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Uses up to ``max_examples`` examples with the lowest id hashes, so the model does not depend on partitioning.
    Null ids and other quality values are ignored. Duplicate labels count once, and conflicting labels both count.
    With no training examples, every score is 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select(F.col("doc_id").cast("long"), "quality")
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs, "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(validate_limit(max_examples))
    )
    with_stats = docs.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id", "quality", F.inline(F.array(text_statistics(F.col("text"))))
    )
    # Duplicate document ids can fan out the join, so reapply the limit.
    examples = (
        with_stats.orderBy(*sample_order, *STATISTIC_NAMES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTIC_NAMES}
    return fit_rule_ensemble(
        features, examples["quality"].to_numpy().astype(float), n_trees, depth
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold`` and else 0.

    ``objections`` lists the conditions that lowered the document's score. Only the text is used. An empty text has
    all-zero statistics and is scored like any other.
    """
    passthrough = PassthroughColumns(docs, _OUTPUT_COLUMNS)
    stats = F.col("statistics")
    # The generator ensures the statistics are computed once, however many rules and downstream filters use them.
    with_stats = docs.select(
        *passthrough.hidden,
        F.explode_outer(F.array(text_statistics(text_or_empty()))).alias("statistics"),
    )
    return with_stats.withColumn("score", model.probability(stats)).select(
        *passthrough.restored,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        model.objections(stats).alias("objections"),
    )


def filter_high_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with only their original columns."""
    passthrough = PassthroughColumns(docs)
    return (
        score_quality(docs.select(*passthrough.hidden, "text"), model, threshold)
        .where("predicted = 1")
        .select(passthrough.restored)
    )
