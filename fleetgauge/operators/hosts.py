"""Host readings: utilization, rates from cumulative counters, and conversion to metric points."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.arrays import deduplicate_by_field, array_sum
from fleetgauge.functions.numbers import (
    is_finite,
    round_to_tenth,
    parse_decimal,
    ratio_or_zero,
)
from fleetgauge.functions.times import MINUTE_MS, SECOND_MS, period_start
from fleetgauge.plans.picking import last_per_key
from fleetgauge.plans.running import NearestNonNull, running
from fleetgauge.schemas import SERIES_KEYS

CPU_MODES = ("user", "system", "idle", "nice", "wio")
CPU_COUNTERS = tuple(f"cpu_{mode}" for mode in CPU_MODES)
MEMORY_READINGS = ("mem_total", "mem_free", "mem_buffered", "mem_cached")
GIB = 1024**3

# Timestamps are unique per key, so a chunk of this duration holds at most 300,000 rows per key.
_CHUNK_MS = 5 * MINUTE_MS


def unpivot_readings(samples: DataFrame) -> DataFrame:
    """Unpivot host samples into one time series point per reading. ``reason`` is set for invalid readings."""

    def to_reading(name: str, value: Column) -> Column:
        parse_error = F.when(F.col(name).isNull(), "missing").when(
            value.isNull(), "not_a_number"
        )
        reason = parse_error.when(~is_finite(value), "not_finite")
        raw_value = F.when(reason.isNotNull(), F.col(name).cast("string"))
        return F.struct(
            F.lit(name).alias("metric_name"),
            value.alias("value"),
            reason.alias("reason"),
            raw_value.alias("given"),
        )

    numeric = [
        to_reading(name, F.col(name).cast("double"))
        for name in (*CPU_COUNTERS, *MEMORY_READINGS)
    ]
    app, instance = (
        F.split_part("app_instance", F.lit("_"), F.lit(index)) for index in (1, 2)
    )
    with_ids = samples.withColumns(
        {"app_id": F.lower(app), "instance_id": F.nullif(instance, F.lit(""))}
    )
    readings = F.inline(
        F.array(*numeric, to_reading("load_one", parse_decimal("load_one")))
    )
    return with_ids.select(
        "seq", "ts_ms", "hostname", "app_id", "instance_id", readings
    )


def get_latest_valid_points(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading for each series and timestamp."""
    valid = readings.where(F.col("reason").isNull())
    return valid.groupBy("ts_ms", *SERIES_KEYS).agg(
        F.max_by("value", "seq").alias("value")
    )


def _deduplicate_readings(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    return last_per_key(
        samples.select("hostname", "ts_ms", "seq", *columns),
        ["hostname", "ts_ms"],
        ["seq"],
    )


def utilization(samples: DataFrame) -> DataFrame:
    """Compute disk, network and memory usage per host and timestamp, including the fullest mount."""
    total, used, free = (
        array_sum(f"disks.{field}") for field in ("total", "used", "free")
    )
    mount_usage = F.transform(
        F.filter("disks", lambda disk: disk["total"] > 0),
        lambda disk, i: F.struct(
            disk["used"] / disk["total"], -i, disk["mount"].alias("mount")
        ),
    )
    memory_used = (
        F.col("mem_total")
        - F.col("mem_free")
        - F.col("mem_buffered")
        - F.col("mem_cached")
    )
    return _deduplicate_readings(samples, ["disks", "nics", *MEMORY_READINGS]).select(
        "hostname",
        "ts_ms",
        (total / GIB).alias("disk_total_gib"),
        (used / GIB).alias("disk_used_gib"),
        (free / GIB).alias("disk_free_gib"),
        (F.try_divide(used, total) * 100).alias("disk_pct"),
        F.array_max(mount_usage)["mount"].alias("fullest_mount"),
        array_sum("nics.bytes_in").alias("bytes_in"),
        array_sum("nics.bytes_out").alias("bytes_out"),
        (F.try_divide(memory_used, "mem_total") * 100).alias("mem_pct"),
    )


def _with_previous(
    readings: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    previous = NearestNonNull(F.struct("ts_ms", *columns), inclusive=False)
    return running(
        readings,
        keys,
        ["ts_ms"],
        piece=period_start("ts_ms", _CHUNK_MS),
        previous=previous,
    )


def _delta_from_previous(name: str) -> Column:
    return F.col(name) - F.col("previous")[name]


def cpu_utilization(samples: DataFrame) -> DataFrame:
    """Compute busy and per-mode CPU percentages since each host's previous complete reading.

    If a counter decreased, e.g. after a reboot, the per-mode percentages are null and ``busy_pct`` is 0.
    """
    complete = _deduplicate_readings(samples, CPU_COUNTERS).where(
        reduce(and_, map(is_finite, CPU_COUNTERS))
    )
    with_previous = _with_previous(complete, ["hostname"], CPU_COUNTERS).where(
        F.col("previous").isNotNull()
    )
    deltas = {mode: _delta_from_previous(f"cpu_{mode}") for mode in CPU_MODES}
    total = reduce(add, deltas.values())
    busy = reduce(add, [delta for mode, delta in deltas.items() if mode != "idle"])

    def to_percent(delta: Column) -> Column:
        return F.when(
            F.least(*deltas.values()) >= 0,
            round_to_tenth(ratio_or_zero(delta, total) * 100),
        )

    mode_pcts = [
        to_percent(delta).alias(f"{mode}_pct") for mode, delta in deltas.items()
    ]
    return with_previous.select(
        "hostname",
        "ts_ms",
        to_percent(busy).otherwise(0.0).alias("busy_pct"),
        *mode_pcts,
    )


def counter_rates(
    readings: DataFrame, keys: Sequence[str], counters: Mapping[str, str]
) -> DataFrame:
    """Compute ``delta_<label>`` and per-second ``rate_<label>`` for cumulative counters.

    ``counters`` maps labels to column names. Readings must be unique per key and timestamp. A decrease is treated
    as a counter reset and yields a null delta and rate.
    """
    elapsed = _delta_from_previous("ts_ms")
    deltas = {
        label: F.when(_delta_from_previous(name) >= 0, _delta_from_previous(name))
        for label, name in counters.items()
    }
    return _with_previous(readings, keys, list(counters.values())).select(
        *keys,
        "ts_ms",
        elapsed.alias("elapsed_ms"),
        *[delta.alias(f"delta_{label}") for label, delta in deltas.items()],
        *[
            (delta * float(SECOND_MS) / elapsed).alias(f"rate_{label}")
            for label, delta in deltas.items()
        ],
    )


def network_rates(samples: DataFrame) -> DataFrame:
    """Compute bytes transferred and bytes per second for each network device reading."""
    devices = _deduplicate_readings(samples, ["nics"]).select(
        "hostname", "ts_ms", F.inline(deduplicate_by_field("nics", "device"))
    )
    return counter_rates(
        devices, ["hostname", "device"], {"in": "bytes_in", "out": "bytes_out"}
    )
