"""Mix sources to target weights using Poisson replication.

A source's *rate* is the expected number of copies of each of its documents. Each document's copy count is sampled
from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. This handles
both downsampling and upsampling, and is deterministic across task retries.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import PassthroughColumns, stage, text_or_empty
from fleetgauge.plans.joins import null_safe_join

# A weight for each source, or a function from a source's size to its weight.
Weights = Mapping[str | None, float] | Callable[[Column], Column]

_MAX_COPIES_PER_TASK = 1024
_UNIFORM_BITS = 53


def temperature_weights(temperature: float) -> Weights:
    """Return weights that are proportional to source size at temperature 1 and more uniform above it."""
    return lambda size: F.pow(size, 1 / temperature)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    total: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled corpus in which each source's expected share is proportional to its weight.

    See :func:`compute_sampling_rates` and :func:`replicate`.
    """
    return replicate(docs, compute_sampling_rates(docs, weights, size, total), seed)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    total: float | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its target ``share`` and the sampling ``rate`` needed to reach it.

    ``size`` is the per-document size (default: length in code points), and ``total`` is the size of the mixture
    (default: the corpus size). Null is treated as a separate source. A source with no weight or zero size gets rate
    0, and shares are normalized over the rest. Raises ``ValueError`` if a weight or total is negative or not finite.
    """
    values = [total or 0, *(() if callable(weights) else weights.values())]
    if not all(0 <= value < math.inf for value in values):
        raise ValueError("weights and total must be finite and not negative")
    size = F.length(text_or_empty()) if size is None else F.greatest(size, F.lit(0))
    sources = docs.groupBy("source").agg(F.sum(size).alias("size"))
    if callable(weights):
        sources = sources.withColumn("weight", weights(F.col("size")))
    else:
        weight_data = {
            "source": pa.array(list(weights), pa.string()),
            "weight": np.fromiter(weights.values(), float),
        }
        sources = null_safe_join(
            sources,
            docs.sparkSession.createDataFrame(pa.table(weight_data)),
            ["source"],
            "left",
        )
    sources = stage(
        sources.withColumn("weight", F.when(F.col("size") > 0, F.col("weight")))
    )
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.zeroifnull(F.try_divide("weight", F.lit(total_weight or 0.0)))
    rate = F.zeroifnull(
        F.try_divide(share * (corpus_size if total is None else total), "size")
    )
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and sort the copies by hash.

    Adds a 0-based ``copy`` index and the sort hash, ``shuffle_key``. Sources missing from ``rates`` are dropped.
    The random draw depends only on the seed, id and text, so duplicate rows get the same draw and raising a rate
    only adds copies.
    """
    cdf_tables = stage(
        rates.select(
            "source", "rate", _poisson_cdf_table(F.zeroifnull("rate")).alias("poisson")
        )
    )
    passthrough = PassthroughColumns(docs, ["copy", "shuffle_key"])
    hashed = docs.select(
        *passthrough.hidden,
        "source",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash")
    )
    uniform = F.shiftrightunsigned("hash", 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
    n_copies = F.col("poisson.least") + F.size(
        F.filter("poisson.cumulative", lambda prob: prob <= uniform)
    )
    with_counts = null_safe_join(hashed, cdf_tables, ["source"]).select(
        *passthrough.aliases.values(), "hash", n_copies.alias("count")
    )
    chunk_starts = F.when(
        F.col("count") > 0,
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(_MAX_COPIES_PER_TASK)),
    )
    chunks = with_counts.withColumn("first", F.explode(chunk_starts))
    if not cdf_tables.where(F.col("rate") > _MAX_COPIES_PER_TASK).isEmpty():
        # Repartition to avoid skew: a tiny, heavily weighted source would otherwise be replicated by a single task.
        chunks = chunks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "hash", "first"
        )
    chunk_end = F.least(F.col("first") + _MAX_COPIES_PER_TASK, F.col("count")) - 1
    copies = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    return copies.select(
        *passthrough.restored, "copy", F.xxhash64("hash", "copy").alias("shuffle_key")
    ).orderBy("shuffle_key")


def poisson_levels(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and its CDF from there, omitting the final 1.

    The combined probability of the truncated tails is below the resolution of the uniform draw. Probabilities are
    computed in log space to avoid underflow at large rates.
    """
    if rate <= 0:
        return 0, np.empty(0)
    half_width = 10 * math.sqrt(rate) + 20
    min_count = max(0, math.floor(rate - half_width))
    log_probs = np.cumsum(
        np.append(0, np.log(rate / np.arange(min_count + 1, rate + half_width)))
    )
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return min_count, cumulative[:-1] / cumulative[-1]


def _poisson_cdf_table(rate: Column) -> Column:
    @F.arrow_udf("least long, cumulative array<double>")
    def tabulate(rates: pa.Array) -> pa.Array:
        table_type = pa.struct(
            {"least": pa.int64(), "cumulative": pa.list_(pa.float64())}
        )
        return pa.array(map(poisson_levels, rates.to_pylist()), table_type)

    return tabulate(rate.cast("double"))
