"""Tests for SequenceFile serialization of arrays and maps, checked against the Java Writable classes."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fleetgauge.sources.sequence_files import read_sequence_files, write_sequence
from fleetgauge.sources.writables import (
    WRITABLE_CLASSES,
    WRITABLE_PACKAGE,
    decode,
    encode,
)
from tests.support import executed_plan

EDGE_VALUES = {
    "boolean": [True, False],
    "byte": [-128, -1, 0, 127],
    "short": [-(2**15), -1, 2**15 - 1],
    "integer": [-(2**31), 0, 2**31 - 1],
    "long": [-(2**63), -1, 2**63 - 1],
    "float": [-0.0, 1.5, 2.0**-149, math.inf, math.nan],
    "double": [-0.0, 0.1, 5e-324, 1.7976931348623157e308, -math.inf, math.nan],
    "string": ["", "\0é😀", "x" * 127, "x" * 128, "x" * 256, "x" * 65_536],
    "binary": [b"", b"\xff\x00\x89"],
}


def serialize_with_java(spark, type_name, values):
    stream = spark._jvm.java.io.ByteArrayOutputStream()
    output = spark._jvm.java.io.DataOutputStream(stream)
    output.writeInt(len(values))
    for value in values:
        if type_name in ("byte", "short"):
            getattr(output, f"write{type_name.title()}")(value)
        elif type_name == "float":
            output.writeFloat(value)
        else:
            getattr(spark._jvm, f"{WRITABLE_PACKAGE}.{WRITABLE_CLASSES[type_name]}")(
                value
            ).write(output)
    return bytes(stream.toByteArray())


def test_edge_value_arrays_match_java_serialization_and_round_trip(spark):
    schema = ", ".join(f"`{type_name}` array<{type_name}>" for type_name in EDGE_VALUES)
    arrays_df = spark.createDataFrame([list(EDGE_VALUES.values())], schema).coalesce(1)
    encoded_df = arrays_df.select(
        [
            encode(F.col(field.name), field.dataType).alias(field.name)
            for field in arrays_df.schema
        ]
    )
    decoded_df = encoded_df.select(
        [
            decode(F.col(field.name), field.dataType).alias(field.name)
            for field in arrays_df.schema
        ]
    )
    assert encoded_df.first().asDict() == {
        type_name: serialize_with_java(spark, type_name, values)
        for type_name, values in EDGE_VALUES.items()
    }
    assert repr(decoded_df.first().asDict()) == repr(EDGE_VALUES)


def test_arrays_and_maps_of_any_length_round_trip(spark):
    sizes_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([0, 1, 255, 256, 257, 512, 50_000])).alias("n")
    )
    array_col = F.transform(
        F.array_repeat(F.lit(0), F.col("n")), lambda _, index: index.cast("string")
    )
    map_col = F.map_from_arrays(
        array_col,
        F.transform(array_col, lambda text, index: F.when(index % 3 > 0, text)),
    )
    df = sizes_df.select(array_col.alias("texts"), map_col.alias("entries"))
    decoded_cols = [
        decode(encode(F.col(field.name), field.dataType), field.dataType)
        for field in df.schema
    ]
    matches_input = (decoded_cols[0] == F.col("texts")) & (
        F.map_entries(decoded_cols[1]) == F.map_entries("entries")
    )
    assert [row[0] for row in df.select(matches_input).collect()] == [True] * 7


@pytest.mark.parametrize(
    ("value", "declared", "message"),
    [
        ("array(1, null)", "array<int>", "cannot hold nulls"),
        ("array(1, 2)", "array<bigint>", "declared type"),
        ("map(1, 2L)", "map<int, double>", "declared type"),
    ],
)
def test_null_array_elements_and_type_mismatches_raise(spark, value, declared, message):
    df = spark.range(1, numPartitions=1).select(F.expr(value).alias("v"))
    with pytest.raises(Exception, match=message):
        df.select(
            decode(
                encode(F.col("v"), df.schema[0].dataType), DataType.fromDDL(declared)
            )
        ).collect()


def test_collections_are_read_without_python_udfs(spark, tmp_path):
    write_sequence(
        spark.range(3, numPartitions=1).selectExpr("id", "map(id, id / 2) AS v"),
        f"{tmp_path}/pairs",
    )
    pairs_df = read_sequence_files(
        spark, f"{tmp_path}/pairs", "k bigint, v map<bigint, double>"
    )
    assert dict(pairs_df.collect()) == {
        key: {key: key / 2} for key in range(3)
    } and "Python" not in executed_plan(pairs_df)
