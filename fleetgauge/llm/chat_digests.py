"""Checksums of formatted conversations, for validating a forest against its source or another run."""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import map_rows
from fleetgauge.llm.bpe_vocabulary import Vocabulary
from fleetgauge.llm.chat_trees import Forest, decode_branches
from fleetgauge.llm.corpus import stage
from fleetgauge.plans.joins import null_safe_join

_REPORT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_tokens long
"""
_HASHED_FIELDS = ("turns", "loss")
_SUMMED_FIELDS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")


def hash_conversations(forest: Forest, vocabulary: Vocabulary) -> DataFrame:
    """Decode each conversation and return its counts and SHA-256 hashes of its turns and of its loss-bearing text.

    A turn is hashed as its role, a newline, its text and a newline. Each branch is decoded once, and its text is
    retained only if a conversation continues before or after it in another tree.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = dict(
        zip(_HASHED_FIELDS, [F.array_join(lines, ""), F.array_join("loss_texts", "")])
    )
    is_partial = F.col("goes_on") | (F.col("position_offset") > 0)
    branches = decode_branches(forest.trees, vocabulary).select(
        "leaf_id",
        "position_offset",
        F.size("turns").cast("long").alias("n_turns"),
        F.length(texts["loss"]).cast("long").alias("loss_chars"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
        *[F.sha2(text, 256).alias(f"{name}_sha256") for name, text in texts.items()],
        *[
            F.when(is_partial, text.cast("binary")).alias(f"{name}_bytes")
            for name, text in texts.items()
        ],
    )
    parts = stage(
        null_safe_join(
            forest.members.select("conv_id", "leaf_id", "is_last"),
            stage(branches),
            ["leaf_id"],
        )
    )
    is_single_part = F.col("is_last") & (F.col("position_offset") == 0)
    sorted_parts = (
        parts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position_offset")
    )
    multipart_hashes = map_rows(
        sorted_parts, _hash_conversation_parts, _REPORT_SCHEMA, "turns_sha256"
    )
    return (
        parts.where(is_single_part)
        .select(*multipart_hashes.columns)
        .union(multipart_hashes)
    )


def _hash_conversation_parts(parts: Iterator[dict]) -> Iterator[dict]:
    """Hash each conversation's parts in order within one task, since partial SHA-256 hashes cannot be combined."""
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        hashers, totals = {name: sha256() for name in _HASHED_FIELDS}, Counter()
        for part in conv_parts:
            totals.update({name: part[name] for name in _SUMMED_FIELDS})
            for name, hasher in hashers.items():
                hasher.update(part[f"{name}_bytes"])
        yield {
            "conv_id": conv_id,
            **totals,
            **{
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            },
        }
