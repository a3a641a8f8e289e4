"""Exchange clustering: find the word classes that maximize the corpus likelihood under a class bigram model.

Classes are assigned to *units*, numbered from 0: each is a word or a group of rare words. Unit 0 marks the end of a
text and is the only member of class 0. The algorithm is distributed as in Uszkoreit and Brants (2008): each task
reassigns a shard's units against a local copy of the class counts, then Spark recomputes the counts after all moves.

Bigram counts stay in a DataFrame. Tasks receive the classes of a bounded *head* of frequent units, whose bigrams with
each other are stored packed. The remaining units form the *tail*, stored as plain rows and joined to a class table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.llm.corpus import stage
from fleetgauge.llm.lexicon import pack, lag_tokens, unpack
from fleetgauge.llm.tail_units import TAIL_CLASSES_SCHEMA, TAIL_PAIRS_SCHEMA, Tail

_UNITS_PER_SHARD = 8192
_TOKENS_PER_PART = 1 << 19
# Shards with more parts are tree-aggregated with this fan-in, so task input stays bounded as the corpus grows.
_PARTS_AT_ONCE = 16
# Only one in this many shards is updated per round, which limits the staleness of each task's class counts.
_TURNS = 2
# Units that together make up this fraction of the tokens barely change the counts, so they are evaluated in one step.
_SHARE_PER_STEP = 1 / 4096
_UNITS_PER_STEP = 512
_PAIRS = "shard long, part long, forward boolean, gaps binary, n binary"
_PART = ("shard", "part", "forward")
_MOVES = "shard long, classes binary, changed boolean"

Batches = Iterator[pa.RecordBatch]


class Clustering(NamedTuple):
    """Class assignments for the ``head`` and the optional ``tail``, with the class bigram ``counts``."""

    head: np.ndarray
    tail: Tail | None
    counts: np.ndarray


@dataclass(frozen=True)
class Layout:
    """The sharding scheme: head units are assigned round-robin to head shards, and tail units to separate shards.

    Each head shard is split into parts according to its token count. A chunk of texts contributes to only one part.
    """

    n_head: int
    n_tail: int
    n_parts: np.ndarray

    @classmethod
    def of(cls, sizes: DataFrame, n_head: int, n_tail: int) -> "Layout":
        n_parts = np.ones(_num_shards(n_head), np.int64)
        unit = F.col("unit")
        for shard, n_tokens in (
            sizes.where(unit < n_head).groupBy(unit % len(n_parts)).sum("n").collect()
        ):
            n_parts[shard] += n_tokens // _TOKENS_PER_PART
        return cls(n_head, n_tail, n_parts)

    @property
    def n_shards(self) -> int:
        """The number of head shards."""
        return len(self.n_parts)

    def units(self, shard: int) -> np.ndarray:
        if shard < self.n_shards:
            return np.arange(shard, self.n_head, self.n_shards)
        return self.n_head + np.arange(
            shard - self.n_shards, self.n_tail, _num_shards(self.n_tail)
        )

    def seats(self) -> dict[str, Column]:
        """Return expressions for each ``unit``'s ``shard`` and its index within that shard (``place``)."""
        in_tail = F.col("unit") >= self.n_head
        unit_offset = F.col("unit") - F.when(in_tail, self.n_head).otherwise(0)
        n_shards = F.when(in_tail, _num_shards(self.n_tail)).otherwise(self.n_shards)
        first_shard = F.when(in_tail, self.n_shards).otherwise(0)
        return {
            "shard": first_shard + unit_offset % n_shards,
            "place": integer_divide(unit_offset, n_shards),
        }

    def pairs(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode a packed part into each bigram's unit index within the shard, neighbouring unit and count."""
        cells = np.cumsum(unpack(row["gaps"]))
        local_indices = cells // self.n_head
        return local_indices, cells - local_indices * self.n_head, unpack(row["n"])


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent term of the corpus log-likelihood."""
    return float(_x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum())


def cluster_units(
    corpus: DataFrame,
    read_chunks: Callable[[Batches], Iterator[tuple[int, np.ndarray]]],
    layout: Layout,
    n_classes: int,
    sweeps: int,
) -> Clustering:
    """Return the highest-likelihood clustering found in up to ``sweeps`` passes over the units.

    ``read_chunks`` converts batches of ``corpus`` into chunks of whole texts, each an identifying hash and its units.
    """
    pairs = stage(
        _aggregate_pairs(
            corpus.mapInArrow(
                lambda batches: emit_head_pairs(layout, read_chunks(batches)), _PAIRS
            )
        )
    )

    def build_clustering(head: np.ndarray, tail: Tail | None) -> Clustering:
        return Clustering(
            head, tail, _class_pair_counts(pairs, layout, head, tail, n_classes)
        )

    initial_classes = np.resize(
        np.arange(1, n_classes, dtype=np.min_scalar_type(n_classes - 1)),
        layout.n_head - 1,
    )
    head, tail = np.insert(initial_classes, 0, 0), None
    if layout.n_tail:
        tail_pairs = corpus.mapInArrow(
            lambda batches: _emit_tail_pairs(layout, read_chunks(batches)),
            TAIL_PAIRS_SCHEMA,
        )
        units = corpus.sparkSession.range(
            layout.n_head, layout.n_head + layout.n_tail
        ).toDF("unit")
        classes = units.withColumn(
            "word_class", (F.col("unit") - 1) % (n_classes - 1) + 1
        )
        tail = Tail.of(
            stage(tail_pairs.groupBy("first", "second").agg(F.sum("n").alias("n"))),
            classes,
            head,
        )

    current = best = build_clustering(head, tail)
    unchanged_rounds = 0
    for round_index in range(sweeps * _TURNS):
        updated = _run_exchange_round(
            pairs, layout, current, F.col("shard") % _TURNS == round_index % _TURNS
        )
        unchanged_rounds = 0 if updated else unchanged_rounds + 1
        if unchanged_rounds == _TURNS:
            break
        if updated:
            current = build_clustering(*updated)
            best = max(
                best, current, key=lambda candidate: log_likelihood(candidate.counts)
            )
    return best


def _run_exchange_round(
    pairs: DataFrame, layout: Layout, start: Clustering, is_active: Column
) -> tuple[np.ndarray, Tail | None] | None:
    """Reassign the units of shards matching ``is_active``. Return the new head and tail, or None if no unit moved."""
    head, tail, counts = start
    neighbours = pairs.where(is_active).mapInArrow(
        partial(_count_neighbour_classes, layout, head, len(counts)), _PAIRS
    )
    n_parts = layout.n_parts.max()
    while n_parts > _PARTS_AT_ONCE:
        neighbours = _aggregate_pairs(
            neighbours.withColumn("part", integer_divide("part", _PARTS_AT_ONCE))
        )
        n_parts = -(-n_parts // _PARTS_AT_ONCE)
    if tail:
        neighbours = neighbours.union(
            _count_tail_neighbour_classes(layout, tail, len(counts), is_active)
        )
    by_shard = neighbours.repartition("shard").sortWithinPartitions("shard")
    # Stage the result to release each round's shuffle files.
    moves = stage(
        by_shard.mapInArrow(partial(_exchange_shards, layout, head, counts), _MOVES)
    )

    new_head = head.copy()
    in_head = F.col("shard") < layout.n_shards
    for shard, packed_classes, _ in moves.where(in_head).collect():
        new_head[layout.units(shard)] = unpack(packed_classes)
    if np.array_equal(new_head, head) and moves.where("changed").isEmpty():
        return None
    if tail:
        inactive_classes = (
            tail.classes.withColumns(layout.seats())
            .where(~is_active)
            .select(tail.classes.columns)
        )
        active_classes = moves.where(~in_head).mapInArrow(
            partial(_unpack_class_assignments, layout), TAIL_CLASSES_SCHEMA
        )
        tail = Tail.of(tail.pairs, inactive_classes.union(active_classes), new_head)
    return new_head, tail


def exchange_units(
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
    assignments: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each unit's best class by likelihood gain, assuming no other unit moves. Updates ``counts`` in place.

    ``assignments`` holds each unit's current class and ``self_counts`` how often it follows itself. Its rows in
    ``after`` and ``before`` count, per class, the other units that occur immediately after and before it.
    """
    gains = _likelihood_gains(after, before, self_counts, assignments, counts)
    rows = np.arange(len(assignments))
    best = 1 + gains[:, 1:].argmax(axis=1)
    moved = gains[rows, best] > gains[rows, assignments]
    one_hot = np.eye(len(counts))
    delta = one_hot[best[moved]] - one_hot[assignments[moved]]
    counts += (
        delta.T @ after[moved]
        + before[moved].T @ delta
        + np.diag(self_counts[moved] @ delta)
    )
    return np.where(moved, best, assignments)


def _likelihood_gains(
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
    assignments: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each unit to each class after removing it from its current class."""
    unit_sizes = after.sum(axis=1) + self_counts
    class_sizes = counts.sum(axis=1)
    rows = np.arange(len(assignments))
    unique_sizes, inverse = np.unique(unit_sizes, return_inverse=True)
    gains = -2 * _x_log_x_delta(class_sizes, unique_sizes[:, None])[inverse]
    current_gains = -2 * _x_log_x_delta(
        class_sizes[assignments] - unit_sizes, unit_sizes
    )
    for neighbour_counts, reverse_counts, class_counts in (
        (after, before, counts),
        (before, after, counts.T),
    ):
        # Most counts are 1 and the rest recur, so compute each distinct delta once and reuse it across units.
        gains += (neighbour_counts == 1).astype(float) @ _x_log_x_delta(
            class_counts.T, 1
        )
        unit, neighbour_class = np.nonzero(neighbour_counts > 1)
        unique_keys, inverse = np.unique(
            neighbour_counts[unit, neighbour_class].astype(np.int64) * len(counts)
            + neighbour_class,
            return_inverse=True,
        )
        deltas = _x_log_x_delta(
            class_counts.T[unique_keys % len(counts)],
            (unique_keys // len(counts))[:, None],
        )
        group_starts = np.flatnonzero(np.diff(unit, prepend=-1))
        gains[unit[group_starts]] += np.add.reduceat(deltas[inverse], group_starts)

        # Correct two cells: the one shared with the current class loses the unit's bigrams, and the diagonal is
        # handled below.
        unit, neighbour_class = np.nonzero(neighbour_counts > 0)
        n = neighbour_counts[unit, neighbour_class]
        cell_count = class_counts[assignments[unit], neighbour_class]
        n_reverse = reverse_counts[unit, assignments[unit]]
        gains[unit, neighbour_class] += (
            _x_log_x_delta(cell_count - n, n_reverse)
            - _x_log_x_delta(cell_count, n_reverse)
            - _x_log_x_delta(class_counts[neighbour_class, neighbour_class], n)
        )
        current_gains += np.bincount(
            unit,
            _x_log_x_delta(cell_count - n, n) * (neighbour_class != assignments[unit]),
            len(assignments),
        )
    within_class = after + before + self_counts[:, None]
    unit, target = np.nonzero(within_class > 0)
    gains[unit, target] += _x_log_x_delta(
        counts[target, target], within_class[unit, target]
    )
    gains[rows, assignments] = current_gains + _x_log_x_delta(
        counts[assignments, assignments] - within_class[rows, assignments],
        within_class[rows, assignments],
    )
    return gains


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _packed(cells: np.ndarray, n: np.ndarray) -> dict:
    return {"gaps": pack(np.diff(cells, prepend=0)), "n": pack(n)}


def _num_shards(n_units: int) -> int:
    return _TURNS * -(-n_units // (_TURNS * _UNITS_PER_SHARD))


def emit_head_pairs(
    layout: Layout, chunks: Iterator[tuple[int, np.ndarray]]
) -> Batches:
    """Emit each head bigram twice: ``forward`` to its first unit's shard, and reversed to its second unit's shard.

    Each chunk yields at most one row per shard and direction, regardless of corpus size.
    """
    n_cells = _UNITS_PER_SHARD * layout.n_head
    for chunk_hash, units in chunks:
        parts, prev_units = chunk_hash % layout.n_parts, lag_tokens(units)
        if layout.n_tail:
            in_head = np.maximum(prev_units, units) < layout.n_head
            prev_units = prev_units[in_head]
            units = units[in_head]
        for forward, key_units, neighbours in (
            ((True, prev_units, units), (False, units, prev_units))
            if len(units)
            else ()
        ):
            local_indices, shards = np.divmod(key_units, layout.n_shards)
            keys, n = np.unique(
                shards * n_cells + local_indices * layout.n_head + neighbours,
                return_counts=True,
            )
            shards, cells = np.divmod(keys, n_cells)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shards[start],
                        "part": parts[shards[start]],
                        "forward": forward,
                    }
                    | _packed(cells[start:end], n[start:end])
                    for start, end in pairwise(
                        np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
                    )
                ]
            )


def _emit_tail_pairs(
    layout: Layout, chunks: Iterator[tuple[int, np.ndarray]]
) -> Batches:
    for _, units in chunks:
        prev_units = lag_tokens(units)
        tail_indices = np.flatnonzero(np.maximum(prev_units, units) >= layout.n_head)
        yield pa.record_batch(
            {
                "first": prev_units[tail_indices],
                "second": units[tail_indices],
                "n": np.ones_like(tail_indices),
            }
        )


def _aggregate_pairs(partial_counts: DataFrame) -> DataFrame:
    return (
        partial_counts.repartition(*_PART)
        .sortWithinPartitions(*_PART)
        .mapInArrow(_merge_pairs, _PAIRS)
    )


def _merge_pairs(batches: Batches) -> Batches:
    for _, group in groupby(_rows(batches), itemgetter(*_PART)):
        rows = list(group)
        cells = np.concatenate([np.cumsum(unpack(row["gaps"])) for row in rows])
        cells, inverse = np.unique(cells, return_inverse=True)
        n = np.bincount(inverse, np.concatenate([unpack(row["n"]) for row in rows]))
        yield pa.RecordBatch.from_pylist([rows[0] | _packed(cells, n)])


def _class_pair_counts(
    pairs: DataFrame,
    layout: Layout,
    classes: np.ndarray,
    tail: Tail | None,
    n_classes: int,
) -> np.ndarray:
    """Compute the class bigram count matrix."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_classes**2)
        for row in _rows(batches):
            local_indices, neighbours, n = layout.pairs(row)
            row_offsets = (
                classes[row["shard"] :: layout.n_shards].astype(np.int64) * n_classes
            )
            totals += np.bincount(
                row_offsets[local_indices] + classes[neighbours], n, len(totals)
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    counts = np.zeros(n_classes**2)
    partial_counts = pairs.where("forward").mapInArrow(
        count_partition, "cell long, n double"
    )
    if tail:
        partial_counts = partial_counts.union(tail.class_pairs(n_classes))
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        counts[cell] = n
    return counts.reshape(n_classes, n_classes)


def _count_neighbour_classes(
    layout: Layout, classes: np.ndarray, n_classes: int, batches: Batches
) -> Batches:
    """Aggregate each part by unit and neighbour class. Self-transitions use the extra class index ``n_classes``."""
    for row in _rows(batches):
        local_indices, neighbours, n = layout.pairs(row)
        neighbour_classes = classes[neighbours].astype(np.int64)
        neighbour_classes[
            neighbours == local_indices * layout.n_shards + row["shard"]
        ] = n_classes
        totals = np.bincount(local_indices * (n_classes + 1) + neighbour_classes, n)
        cells = np.flatnonzero(totals > 0)
        yield pa.RecordBatch.from_pylist([row | _packed(cells, totals[cells])])


def _count_tail_neighbour_classes(
    layout: Layout, tail: Tail, n_classes: int, is_active: Column
) -> DataFrame:
    """Compute the tail's counterpart of :func:`_count_neighbour_classes`.

    A row with a null ``forward`` holds the class assignments of a shard's units.
    """

    def pack_entries(batches: Batches) -> Batches:
        for batch in batches:
            for shard, forward, entries in zip(*batch.columns):
                cells, n = (column.to_numpy() for column in entries.values.flatten())
                row = {name: [value] for name, value in _packed(cells, n).items()}
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "part": [0],
                        "forward": pa.array([forward], pa.bool_()),
                    }
                    | row
                )

    neighbours = tail.neighbours(n_classes).withColumns(layout.seats()).where(is_active)
    cell = F.col("place") * (n_classes + 1) + F.col("kind")
    cell_counts = neighbours.groupBy("shard", "forward", cell.alias("cell")).agg(
        F.sum("n").alias("n")
    )
    assignments = (
        tail.classes.withColumns(layout.seats())
        .where(is_active)
        .select("shard", F.lit(None), "place", "word_class")
    )
    shard_entries = (
        cell_counts.union(assignments)
        .groupBy("shard", "forward")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "n"))))
    )
    return shard_entries.toDF("shard", "forward", "entries").mapInArrow(
        pack_entries, _PAIRS
    )


def _unpack_class_assignments(layout: Layout, moves: Batches) -> Batches:
    for row in _rows(moves):
        yield pa.record_batch(
            {"unit": layout.units(row["shard"]), "word_class": unpack(row["classes"])}
        )


def _exchange_shards(
    layout: Layout, head: np.ndarray, start_counts: np.ndarray, batches: Batches
) -> Batches:
    for shard, parts in groupby(_rows(batches), itemgetter("shard")):
        units = layout.units(shard)
        counts = start_counts.copy()
        start_classes = (
            head[units] if shard < layout.n_shards else np.zeros(len(units), np.int64)
        )
        before, after = np.zeros((2, len(units), len(counts) + 1))
        arrays_by_direction = {True: after, False: before, None: start_classes}
        for part in parts:
            arrays_by_direction[part["forward"]].reshape(-1)[
                np.cumsum(unpack(part["gaps"]))
            ] += unpack(part["n"])
        classes = start_classes.copy()
        sizes = after.sum(axis=1)
        candidates = np.flatnonzero((sizes > 0) & (classes > 0))
        step_ids = (np.cumsum(sizes[candidates]) - sizes[candidates]) // (
            counts.sum() * _SHARE_PER_STEP
        )
        step_ids += np.arange(len(candidates)) // _UNITS_PER_STEP
        for start, end in pairwise(
            np.flatnonzero(np.diff(step_ids, prepend=-1, append=-1))
        ):
            indices = candidates[start:end]
            classes[indices] = exchange_units(
                after[indices, :-1],
                before[indices, :-1],
                after[indices, -1],
                classes[indices],
                counts,
            )
        yield pa.record_batch(
            {
                "shard": [shard],
                "classes": [pack(classes)],
                "changed": [(classes != start_classes).any()],
            }
        )


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | int) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
