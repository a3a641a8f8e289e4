"""Resolve each entity's *origin*: the put that created it and its start time.

Puts are applied in ``seq`` order. A put with a timestamp creates its entity. An accepted put also creates any
unknown entities it references as related; these *stubs* inherit the referrer's start time. A put without a timestamp
is accepted only if its entity already exists, so both acceptance and start times can depend on a long chain of puts.

Aggregations and joins resolve everything except references (``mentions``) from entities that may themselves be stubs.
Those are range-partitioned by ``seq``, and each task replays one range. Dependencies only propagate forward in
``seq``, so each iteration advances a chain through at least one full range, regardless of how many links it has there.
A range is replayed again only if one of its referrers has been assigned an earlier origin.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.joins import null_safe_join
from fleetgauge.plans.picking import first_per_key
from fleetgauge.plans.staging import materialize
from fleetgauge.schemas import ENTITY_KEYS

REFERENCES_PER_TASK = 100_000
# Sentinel ``created_seq`` for an entity that existed before any of the puts.
ALREADY_STORED_SEQ = -(2**63)

_ORIGIN_COLUMNS = ("created_seq", "is_stub", "start_ms", "inserted_ms")
# In a reference row, columns prefixed with ``by_`` describe the referrer: the entity whose put contains the reference.
_REFERRER_KEY = ("by_type", "by_id")
_STUB_SCHEMA = "entity_type string, entity_id string, seq bigint, inserted_ms bigint, range int, by_start_ms bigint"
_MAX_SEQ = 2**63 - 1


def _put_time() -> Column:
    return F.coalesce("start_ms", F.array_min("events.ts_ms"))


def _extract_references(puts: DataFrame) -> DataFrame:
    referrer_cols = [
        F.col(key).alias(alias) for key, alias in zip(ENTITY_KEYS, _REFERRER_KEY)
    ]
    references = puts.select("seq", "inserted_ms", *referrer_cols, F.inline("related"))
    return references.where(
        (F.col("entity_type") != F.col("by_type"))
        | (F.col("entity_id") != F.col("by_id"))
    )


def _get_direct_origins(puts: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return each entity's origin from its own puts, if any, and whether another entity referenced it earlier."""
    origins = puts.where(_put_time().isNotNull()).withColumns(
        {"created_seq": F.col("seq"), "is_stub": F.lit(False), "start_ms": _put_time()}
    )
    origins = origins.select(*ENTITY_KEYS, *_ORIGIN_COLUMNS)
    if stored is not None:
        origins = origins.unionByName(
            stored.withColumn("created_seq", F.lit(ALREADY_STORED_SEQ))
        )
    origins_and_references = origins.unionByName(
        _extract_references(puts).select(*ENTITY_KEYS, "seq"), allowMissingColumns=True
    )
    first_reference_seq = F.min("seq")
    first_created_seq = F.min("created_seq")
    return origins_and_references.groupBy(*ENTITY_KEYS).agg(
        *[F.min_by(name, "created_seq").alias(name) for name in _ORIGIN_COLUMNS],
        (
            first_created_seq.isNull()
            | (first_reference_seq < first_created_seq).eqNullSafe(True)
        ).alias("named_first"),
    )


def _get_early_references(puts: DataFrame, direct_origins: DataFrame) -> DataFrame:
    """Return references that precede the target entity's first timestamped put, joined to the referrer's direct origin."""
    targets = direct_origins.where("named_first").select(*ENTITY_KEYS, "created_seq")
    referrers = direct_origins.select(
        *ENTITY_KEYS, "created_seq", "start_ms", "named_first"
    )
    referrers = referrers.toDF(
        *_REFERRER_KEY, "by_created_seq", "by_start_ms", "by_named_first"
    )
    early_references = null_safe_join(_extract_references(puts), targets, ENTITY_KEYS)
    early_references = early_references.where(
        F.col("created_seq").isNull() | (F.col("seq") < F.col("created_seq"))
    )
    return null_safe_join(
        early_references.drop("created_seq"), referrers, _REFERRER_KEY
    )


def _to_stub_origins(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        *ENTITY_KEYS, "seq", F.lit(True), "by_start_ms", "inserted_ms"
    ).toDF(*ENTITY_KEYS, *_ORIGIN_COLUMNS)


def _encode_entity_ids(mentions: pa.Table) -> np.ndarray:
    """Encode entity keys as dense integer IDs, returning one row for the referrers and one for their targets."""
    type_codes, id_codes = (
        pa.chunked_array(mentions[referrer_col].chunks + mentions[target_col].chunks)
        .combine_chunks()
        .dictionary_encode()
        .indices
        for referrer_col, target_col in zip(_REFERRER_KEY, ENTITY_KEYS)
    )
    composite_keys = (
        type_codes.to_numpy().astype(np.int64) * len(id_codes) + id_codes.to_numpy()
    )
    return np.unique(composite_keys, return_inverse=True)[1].reshape(2, -1)


def _replay_range(mentions: pa.Table) -> pa.Table:
    """Replay one range of references in ``seq`` order, keeping the first accepted reference to each entity."""
    mentions = mentions.sort_by("seq")
    referrers, targets = _encode_entity_ids(mentions)
    # Per entity, the ``seq`` of the put that created it and the index of the row that holds its start time.
    created_seq = np.full(2 * len(mentions), _MAX_SEQ)
    start_row = np.zeros(2 * len(mentions), np.int64)
    created_seq[referrers], start_row[referrers] = mentions["by_created_seq"].fill_null(
        _MAX_SEQ
    ), np.arange(len(mentions))
    created_seq = created_seq.tolist()
    start_row = start_row.tolist()
    first_references = {}
    for row, (seq, referrer, target) in enumerate(
        zip(mentions["seq"].to_pylist(), referrers.tolist(), targets.tolist())
    ):
        if created_seq[referrer] <= seq and target not in first_references:
            first_references[target] = row, start_row[referrer]
            # On a tie, the existing origin came from an earlier replay of this range, so overwrite its start time.
            if seq <= created_seq[target]:
                created_seq[target], start_row[target] = seq, start_row[referrer]
    rows, start_rows = (
        np.array(list(first_references.values()), np.int64).reshape(-1, 2).T
    )
    stubs = mentions.select([*ENTITY_KEYS, "seq", "inserted_ms", "range"]).take(rows)
    return stubs.append_column("by_start_ms", mentions["by_start_ms"].take(start_rows))


def _resolve_stub_chains(
    mentions: DataFrame, known_origins: DataFrame, mentions_per_task: int
) -> DataFrame:
    """Return candidate origins for the stubs created by ``mentions``, starting from ``known_origins``.

    An entity may have several candidates; the earliest is its actual origin.
    """

    def replay(references: DataFrame, origins: DataFrame) -> DataFrame:
        referrers = origins.select(*ENTITY_KEYS, "created_seq", "start_ms").toDF(
            *_REFERRER_KEY, "by_created_seq", "by_start_ms"
        )
        enriched = null_safe_join(
            references,
            first_per_key(referrers, _REFERRER_KEY, ["by_created_seq"]),
            _REFERRER_KEY,
            "left",
        )
        return enriched.groupBy("range").applyInArrow(_replay_range, _STUB_SCHEMA)

    n_ranges = math.ceil(mentions.count() / mentions_per_task)
    if n_ranges <= 1:
        return (
            _to_stub_origins(
                replay(mentions.withColumn("range", F.lit(0)), known_origins)
            )
            if n_ranges
            else known_origins.limit(0)
        )
    mentions = materialize(
        mentions.repartitionByRange(n_ranges, "seq").withColumn(
            "range", F.spark_partition_id()
        )
    )
    stubs = changed_stubs = materialize(replay(mentions, known_origins))
    while True:
        affected = null_safe_join(
            mentions,
            changed_stubs.select(*ENTITY_KEYS, "range").toDF(
                *_REFERRER_KEY, "by_range"
            ),
            _REFERRER_KEY,
        )
        stale_ranges = [
            range_id
            for (range_id,) in affected.where("by_range < range")
            .select("range")
            .distinct()
            .collect()
        ]
        if not stale_ranges:
            return _to_stub_origins(stubs)
        is_stale = F.col("range").isin(stale_ranges)
        recomputed = materialize(
            replay(
                mentions.where(is_stale),
                known_origins.unionByName(_to_stub_origins(stubs)),
            )
        )
        changed_stubs = recomputed.exceptAll(stubs.where(is_stale))
        stubs = stubs.where(~is_stale).unionByName(recomputed)


def resolve_entities(
    puts: DataFrame,
    stored: DataFrame | None = None,
    mentions_per_task: int = REFERENCES_PER_TASK,
) -> DataFrame:
    """Return one row per entity that exists after the puts, with its start time and the put that created it.

    ``stored`` holds pre-existing entities, which are returned with ``created_seq`` set to ``ALREADY_STORED_SEQ``.
    """
    direct_origins = materialize(_get_direct_origins(puts, stored))
    created_directly = direct_origins.where(F.col("created_seq").isNotNull())
    provisional_origins, final_origins = (
        created_directly.where(F.col("named_first") == flag).drop("named_first")
        for flag in (True, False)
    )

    early_references = materialize(_get_early_references(puts, direct_origins))
    direct_references = early_references.where(
        ~F.col("by_named_first") & (F.col("by_created_seq") <= F.col("seq"))
    )
    chained_references = early_references.where("by_named_first").select(
        "seq", "inserted_ms", *_REFERRER_KEY, *ENTITY_KEYS
    )
    known_origins = provisional_origins.unionByName(_to_stub_origins(direct_references))
    candidates = known_origins.unionByName(
        _resolve_stub_chains(chained_references, known_origins, mentions_per_task)
    )
    return materialize(
        final_origins.unionByName(
            first_per_key(candidates, ENTITY_KEYS, ["created_seq"])
        )
    )
