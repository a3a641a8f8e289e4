"""Read and write SequenceFiles of typed keys and values. Spark supports this format only through the RDD API.

All records stay in the JVM. The PySpark RDD API would pickle every pair, and fail to write a column that holds both
small and large integers. Arrays and maps of primitives are serialized and deserialized with column expressions.
"""

from collections.abc import Callable

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from fleetgauge.plans.staging import with_non_inlined_column
from fleetgauge.sources.filesystem import FileSystemClient
from fleetgauge.sources.writables import (
    WRITABLE_CLASSES,
    WRITABLE_PACKAGE,
    decode,
    encode,
)

CODECS = {
    "deflate": "DefaultCodec",
    "gzip": "GzipCodec",
    "bzip2": "BZip2Codec",
    "lz4": "Lz4Codec",
    "snappy": "SnappyCodec",
}
_MAPRED_PACKAGE = "org.apache.hadoop.mapred"
_PRIMITIVE_TYPES = WRITABLE_CLASSES.keys() - {"array", "map"}
_RAW_PAIR_TYPES = [BinaryType(), BinaryType()]


def write_sequence(
    pairs_df: DataFrame, path: str, compression: str = "deflate"
) -> None:
    """Write non-null key and value columns to a new directory, using block compression."""
    spark = pairs_df.sparkSession
    data_types = _validate_pair_types(pairs_df.schema)
    if compression != "none" and compression not in CODECS:
        raise ValueError(
            f"compression must be 'none' or one of {list(CODECS)}, not {compression!r}"
        )
    job_conf = _java(spark, f"{_MAPRED_PACKAGE}.JobConf")(
        spark._jsc.hadoopConfiguration()
    )
    if compression != "none":
        compress_key = "mapreduce.output.fileoutputformat.compress"
        job_conf.set(compress_key, "true")
        job_conf.set(f"{compress_key}.type", "BLOCK")
        job_conf.set(
            f"{compress_key}.codec",
            f"{WRITABLE_PACKAGE}.compress.{CODECS[compression]}",
        )

    null_error = F.raise_error("a SequenceFile cannot hold nulls")
    for name in pairs_df.columns:
        pairs_df = with_non_inlined_column(pairs_df, name, F.coalesce(name, null_error))
    output_format = f"{_MAPRED_PACKAGE}.SequenceFileOutputFormat"
    if _has_collection_type(data_types):
        output_format = f"{_MAPRED_PACKAGE}.SequenceFileAsBinaryOutputFormat"
        key_class, value_class = _get_writable_classes(spark, data_types)
        _java(spark, output_format).setSequenceFileOutputKeyClass(job_conf, key_class)
        _java(spark, output_format).setSequenceFileOutputValueClass(
            job_conf, value_class
        )
        pairs_df = _transcode_columns(pairs_df, encode, data_types)
        data_types = _RAW_PAIR_TYPES
    converted_rdd = _convert_in_jvm(
        spark,
        getattr(pairs_df._jdf, "as")(_build_pair_encoder(spark, data_types)).rdd(),
        "JavaToWritable",
    )
    writable_rdd = _java(spark, "org.apache.spark.api.java.JavaPairRDD").fromJavaRDD(
        converted_rdd.toJavaRDD()
    )
    writable_rdd.saveAsHadoopFile(
        path,
        *_get_writable_classes(spark, data_types),
        _class(spark, output_format),
        job_conf,
    )


def read_sequence_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read SequenceFiles with the given two-column schema. Raise an error if the stored types do not match."""
    parsed_schema = StructType.fromDDL(schema)
    data_types = _validate_pair_types(parsed_schema)
    _validate_header(spark, path, data_types)
    is_raw = _has_collection_type(data_types)
    input_format = _class(
        spark, f"{_MAPRED_PACKAGE}.SequenceFile{'AsBinary' * is_raw}InputFormat"
    )
    read_types = _RAW_PAIR_TYPES if is_raw else data_types
    writable_rdd = spark._jsc.hadoopFile(
        path, input_format, *_get_writable_classes(spark, read_types)
    ).rdd()
    dataset = spark._jsparkSession.createDataset(
        _convert_in_jvm(spark, writable_rdd, "WritableToJava", None),
        _build_pair_encoder(spark, read_types),
    )
    pairs_df = DataFrame(dataset.toDF(), spark).toDF(*parsed_schema.names)
    return _transcode_columns(pairs_df, decode, data_types) if is_raw else pairs_df


def _validate_pair_types(schema: StructType) -> list[DataType]:
    def get_component_types(data_type: DataType) -> list[DataType]:
        if isinstance(data_type, MapType):
            return [data_type.keyType, data_type.valueType]
        return (
            [data_type.elementType] if isinstance(data_type, ArrayType) else [data_type]
        )

    data_types = [field.dataType for field in schema]
    if (
        len(data_types) != 2
        or not {
            component.typeName()
            for data_type in data_types
            for component in get_component_types(data_type)
        }
        <= _PRIMITIVE_TYPES
    ):
        raise ValueError(
            f"expected two primitives, or lists or maps of them, not {schema.simpleString()}"
        )
    return data_types


def _validate_header(
    spark: SparkSession, path: str, data_types: list[DataType]
) -> None:
    """Check the length-prefixed key and value class names that follow the file's four magic and version bytes."""
    fs = FileSystemClient(spark, path)
    class_names = [
        f"{WRITABLE_PACKAGE}.{WRITABLE_CLASSES[data_type.typeName()]}"
        for data_type in data_types
    ]
    expected = b"".join(bytes([len(name)]) + name.encode() for name in class_names)
    if (part_file := fs.last_match(f"{path}/part-*")) and fs.read_head(
        part_file, 4 + len(expected)
    )[4:] != expected:
        raise ValueError(f"{path} does not hold pairs of {' and '.join(class_names)}")


def _has_collection_type(data_types: list[DataType]) -> bool:
    return any(data_type.typeName() not in _PRIMITIVE_TYPES for data_type in data_types)


def _transcode_columns(
    pairs_df: DataFrame, transcode: Callable, data_types: list[DataType]
) -> DataFrame:
    return pairs_df.select(
        [
            transcode(F.col(name), data_type).alias(name)
            for name, data_type in zip(pairs_df.columns, data_types)
        ]
    )


def _java(spark: SparkSession, name: str) -> JavaClass:
    java_class = getattr(spark._jvm, name)
    if not isinstance(java_class, JavaClass):
        raise RuntimeError(
            f"SequenceFiles need the class {name}, which Spark {spark.version} does not have"
        )
    return java_class


def _class(spark: SparkSession, name: str):
    return _java(spark, "java.lang.Class").forName(name)


def _get_writable_classes(spark: SparkSession, data_types: list[DataType]) -> list:
    return [
        _class(spark, f"{WRITABLE_PACKAGE}.{WRITABLE_CLASSES[data_type.typeName()]}")
        for data_type in data_types
    ]


def _build_pair_encoder(spark: SparkSession, data_types: list[DataType]):
    encoders = _java(spark, "org.apache.spark.sql.Encoders")
    return encoders.tuple(
        *[
            getattr(encoders, data_type.typeName().upper().replace("INTEGER", "INT"))()
            for data_type in data_types
        ]
    )


def _convert_in_jvm(spark: SparkSession, pair_rdd, direction: str, *converter_args):
    """Apply the Writable converter that PySpark uses, keeping the resulting RDD in the JVM."""
    converter = _java(spark, f"org.apache.spark.api.python.{direction}Converter")(
        *converter_args
    )
    return _java(spark, "org.apache.spark.api.python.PythonHadoopUtil").convertRDD(
        pair_rdd, converter, converter
    )
