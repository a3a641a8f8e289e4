"""Strict JSON parsing with Spark's parser, falling back to an exact Python parser for input that Spark rejects."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetgauge.functions.arrays import bind_once
from fleetgauge.functions.exact_json import parse_json_strict
from fleetgauge.functions.numbers import to_column
from fleetgauge.plans.staging import with_non_inlined_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct. Returns null unless it is exactly one JSON object matching ``fields_ddl``.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel element. The array and sentinel use a random field name, so the input cannot spoof them.
    """
    sentinel = f"_{uuid.uuid4().hex}"
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), to_column(text), F.lit(f',{{"{sentinel}":true}}]}}')
    )
    schema = (
        f"{sentinel} array<struct<{fields_ddl}, {sentinel}: boolean>>, _broken string"
    )

    def extract_single_object(parsed: Column) -> Column:
        elements = parsed[sentinel]
        return F.when(
            parsed["_broken"].isNull()
            & (F.array_size(elements) == 2)
            & F.get(elements, 1)[sentinel],
            F.get(elements, 0),
        )

    return bind_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_single_object
    )


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    json_col: str,
    data_type: str,
    fast_path: Column,
    fallback: Callable[[dict], object],
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into ``output_col``, which is null on a schema mismatch.

    ``fast_path`` parses in the JVM and can be null even for valid JSON: Spark's parser has depth and length limits,
    and fails on a duplicate key whose first value has the wrong type. Only rows where it is null are parsed in
    Python, where ``fallback`` receives the parsed object and raises ``ValueError`` on a schema mismatch.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def parse_or_none(raw_json: str) -> object:
        try:
            return (
                fallback(value)
                if isinstance(value := parse_json_strict(raw_json), dict)
                else None
            )
        except ValueError:
            return None

    @F.arrow_udf(data_type)
    def parse_fallback_udf(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_or_none(raw_json) if raw_json else None
                for raw_json in json_strings.to_pylist()
            ],
            arrow_type,
        )

    fallback_result = parse_fallback_udf(
        F.when(F.col(output_col).isNull(), F.make_valid_utf8(json_col))
    )
    return with_non_inlined_column(
        with_non_inlined_column(df, output_col, fast_path.cast(data_type)),
        output_col,
        F.coalesce(output_col, fallback_result),
    )


def is_text_or_null(*values: Column) -> Column:
    """Check that every variant is a JSON string, JSON null or missing. A string schema alone accepts any JSON type."""
    return F.forall(
        F.array(*values),
        lambda value: value.isNull()
        | F.schema_of_variant(value).isin("STRING", "VOID"),
    )


def for_all(array_col: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return true unless ``predicate`` is false for some element. A null array therefore returns true."""
    return F.coalesce(F.forall(array_col, lambda item: predicate(item)), F.lit(True))
