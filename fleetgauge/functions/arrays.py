"""Column expressions for working with arrays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_column


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def size_or_zero(array_col: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def array_sum(array_col: Column | str, data_type: str = "bigint") -> Column:
    """Sum a numeric array. Returns null for a null or empty array."""
    total = F.aggregate(array_col, F.lit(0).cast(data_type), lambda acc, x: acc + x)
    return F.when(F.array_size(array_col) > 0, total)


def deduplicate_by_field(array_col: Column | str, field: str) -> Column:
    """Keep the last struct for each value of ``field``. Arrays that had duplicates are returned sorted by ``field``."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~F.get(sorted_entries, i + 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )["item"]

    def deduplicate(items: Column) -> Column:
        indexed_entries = F.transform(
            items,
            lambda item, i: F.struct(
                item[field].alias("key"), i.alias("place"), item.alias("item")
            ),
        )
        has_unique_keys = F.array_size(F.array_distinct(items[field])) == F.array_size(
            items
        )
        return F.when(has_unique_keys, items).otherwise(
            bind_once(F.sort_array(indexed_entries), keep_last_per_key)
        )

    return bind_once(to_column(array_col), deduplicate)


def path_prefixes(path: Column | str, separator: str) -> Column:
    """Return every prefix that ends before a separator, shortest first, followed by the full path."""
    path = to_column(path)
    depth = F.length(path) - F.length(F.replace(path, F.lit(separator))) + 1
    return F.transform(
        F.sequence(F.lit(1), depth),
        lambda n: F.call_function("substring_index", path, F.lit(separator), n),
    )


def format_key_value(name: Column, value: Column) -> Column:
    """Format a pair as ``name=value``. Returns null if either is null."""
    return F.concat(name, F.lit("="), value)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true. Explode the result to evaluate several filters in a single scan."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )
