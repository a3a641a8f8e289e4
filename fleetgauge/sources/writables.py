"""Column expressions that serialize and deserialize arrays and maps as Hadoop Writables for SequenceFiles.

Spark converts primitive types natively. However, it cannot read an ArrayWritable, whose bytes do not include the
element type, and it reads map entries without their declared types. Byte offsets are 1-based.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from fleetgauge.functions.arrays import bind_once

WRITABLE_PACKAGE = "org.apache.hadoop.io"
# The standard Writable class for each Spark type.
WRITABLE_CLASSES = {
    "boolean": "BooleanWritable",
    "byte": "ByteWritable",
    "short": "ShortWritable",
    "integer": "IntWritable",
    "long": "LongWritable",
    "float": "FloatWritable",
    "double": "DoubleWritable",
    "string": "Text",
    "binary": "BytesWritable",
    "array": "ArrayWritable",
    "map": "MapWritable",
}
_BYTE_WIDTHS = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "long": 8,
    "float": 4,
    "double": 8,
}
# The Java class and methods that convert each floating-point type to and from raw bits. Spark has no built-in for this.
_FLOAT_BIT_CONVERTERS = {
    "float": ("java.lang.Float", "floatToRawIntBits", "intBitsToFloat"),
    "double": ("java.lang.Double", "doubleToRawLongBits", "longBitsToDouble"),
}
# MapWritable's predefined type tags for keys and values. Any other type is declared in the map's header.
_PREDEFINED_TYPE_TAGS = {
    "boolean": -126,
    "binary": -125,
    "float": -124,
    "integer": -123,
    "long": -122,
    "string": -116,
}
_NULL_TYPE_TAG = -119
# A Text length is a VInt: one byte up to 127. Above that, the first byte is this value minus the number of length
# bytes that follow.
_LONG_TEXT = 0x90
_ITEMS_PER_STRIDE = 256

ColumnTransform = Callable[[Column], Column]


def encode(value: Column, kind: DataType) -> Column:
    """Serialize a primitive, or an array or map of primitives, to bytes. Only map values may be null."""
    return F.unhex(_encode_primitive_hex(value, kind))


def decode(raw: Column, kind: DataType) -> Column:
    """Deserialize bytes from :func:`encode` or another writer. A type mismatch is an error."""
    if isinstance(kind, ArrayType):
        return bind_once(
            raw, lambda bound_raw: _decode_list(bound_raw, kind.elementType)
        )
    if isinstance(kind, MapType):
        return bind_once(raw, lambda bound_raw: _decode_map(bound_raw, kind))
    return _decode_primitive(raw, F.lit(1), kind)


def _to_fixed_width_hex(number: Column, width: Column | int) -> Column:
    return F.right(
        F.lpad(F.hex(number.cast("long")), 16, "0"), F.lit(width * 2).cast("int")
    )


def _encode_primitive_hex(value: Column, kind: DataType) -> Column:
    type_name = kind.typeName()
    if isinstance(kind, MapType):
        return _encode_map_hex(value, kind)
    if isinstance(kind, ArrayType):
        null_error = F.raise_error("a SequenceFile cannot hold nulls outside maps")
        encoded_items = F.transform(
            value,
            lambda item: _encode_primitive_hex(
                F.coalesce(item, null_error), kind.elementType
            ),
        )
        return F.concat(
            _to_fixed_width_hex(F.size(value), 4), F.array_join(encoded_items, "")
        )
    if type_name in _FLOAT_BIT_CONVERTERS:
        java_class, to_bits, _ = map(F.lit, _FLOAT_BIT_CONVERTERS[type_name])
        value = F.java_method(java_class, to_bits, value)
    if type_name in _BYTE_WIDTHS:
        return _to_fixed_width_hex(value, _BYTE_WIDTHS[type_name])
    size = F.octet_length(value)
    if type_name == "binary":
        return F.concat(_to_fixed_width_hex(size, 4), F.hex(value))
    width = F.ceil(F.length(F.hex(size)) / 2)
    multibyte_prefix = F.concat(
        _to_fixed_width_hex(_LONG_TEXT - width, 1), _to_fixed_width_hex(size, width)
    )
    return F.concat(
        F.when(size < 128, _to_fixed_width_hex(size, 1)).otherwise(multibyte_prefix),
        F.hex(value),
    )


def _encode_class_name(type_name: str) -> bytes:
    """Return the length-prefixed Writable class name for a type, as stored in a map header."""
    class_name = f"{WRITABLE_PACKAGE}.{WRITABLE_CLASSES[type_name]}".encode()
    return len(class_name).to_bytes(2) + class_name


def _encode_class_id(class_id: int) -> bytes:
    return class_id.to_bytes(1, signed=True)


def _encode_map_hex(map_col: Column, kind: MapType) -> Column:
    custom_types = sorted(
        {kind.keyType.typeName(), kind.valueType.typeName()}
        - _PREDEFINED_TYPE_TAGS.keys()
    )
    tags = _PREDEFINED_TYPE_TAGS | {
        name: class_id for class_id, name in enumerate(custom_types, 1)
    }
    header = bytes([len(custom_types)]) + b"".join(
        _encode_class_id(tags[name]) + _encode_class_name(name) for name in custom_types
    )

    def encode_tagged(item: Column, data_type: DataType) -> Column:
        encoded_item = F.concat(
            F.lit(_encode_class_id(tags[data_type.typeName()]).hex()),
            _encode_primitive_hex(item, data_type),
        )
        return F.when(item.isNull(), _encode_class_id(_NULL_TYPE_TAG).hex()).otherwise(
            encoded_item
        )

    def encode_entry(entry: Column) -> Column:
        return F.concat(
            encode_tagged(entry["key"], kind.keyType),
            encode_tagged(entry["value"], kind.valueType),
        )

    encoded_entries = F.transform(F.map_entries(map_col), encode_entry)
    return F.concat(
        F.lit(header.hex()),
        _to_fixed_width_hex(F.size(map_col), 4),
        F.array_join(encoded_entries, ""),
    )


def _read_unsigned_int(
    raw: Column, offset: Column | int, width: Column | int
) -> Column:
    return F.conv(F.hex(F.substring(raw, offset, width)), 16, 10).cast("int")


def _with_content_span(
    raw: Column,
    offset: Column,
    kind: DataType,
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func`` to the start offset and size of the payload of the primitive at ``offset``."""
    type_name = kind.typeName()
    if type_name != "string":
        return (
            func(offset, F.lit(_BYTE_WIDTHS[type_name]))
            if type_name in _BYTE_WIDTHS
            else func(offset + 4, _read_unsigned_int(raw, offset, 4))
        )

    def apply_to_text(first_byte: Column) -> Column:
        width = _LONG_TEXT - first_byte
        return F.when(first_byte < 128, func(offset + 1, first_byte)).otherwise(
            func(offset + 1 + width, _read_unsigned_int(raw, offset + 1, width))
        )

    return bind_once(_read_unsigned_int(raw, offset, 1), apply_to_text)


def _primitive_end_offset(raw: Column, offset: Column, kind: DataType) -> Column:
    return _with_content_span(raw, offset, kind, lambda start, size: start + size)


def _decode_primitive(raw: Column, offset: Column, kind: DataType) -> Column:
    type_name = kind.typeName()
    payload = _with_content_span(
        raw, offset, kind, lambda start, size: F.substring(raw, start, size)
    )
    if type_name not in _BYTE_WIDTHS:
        return (
            payload
            if type_name == "binary"
            else F.make_valid_utf8(payload.cast("string"))
        )
    signed = F.shiftright(
        F.conv(F.rpad(F.hex(payload), 16, "0"), 16, -10).cast("long"),
        64 - 8 * _BYTE_WIDTHS[type_name],
    )
    if type_name in _FLOAT_BIT_CONVERTERS:
        java_class, _, from_bits = map(F.lit, _FLOAT_BIT_CONVERTERS[type_name])
        return F.java_method(
            java_class,
            from_bits,
            signed.cast("int") if type_name == "float" else signed,
        ).cast(kind)
    return signed.cast(kind)


def _scan_offsets(
    start_offset: Column, n_steps: Column, advance: ColumnTransform
) -> Column:
    """Return ``start_offset`` followed by the offset after each of ``n_steps`` applications of ``advance``."""

    def append_next_offset(offsets: Column, _: Column) -> Column:
        return F.concat(offsets, F.array(advance(F.element_at(offsets, -1))))

    return F.aggregate(
        F.array_repeat(F.lit(0), n_steps.cast("int")),
        F.array(start_offset),
        append_next_offset,
    )


def _decode_items(
    raw: Column,
    count_offset: Column,
    advance: ColumnTransform,
    decode_item: ColumnTransform,
) -> Column:
    """Apply ``decode_item`` to each item of a count-prefixed sequence that must fill the remaining bytes.

    Appending to an array copies it, so offsets are scanned in strides to avoid quadratic time on long arrays.
    """

    def advance_stride(offset: Column) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), _ITEMS_PER_STRIDE),
            offset,
            lambda acc, _: advance(acc),
        )

    def find_item_offsets(n_items: Column) -> Column:
        def scan_stride(offset: Column, stride_index: Column) -> Column:
            return _scan_offsets(
                offset,
                F.least(
                    n_items - stride_index * _ITEMS_PER_STRIDE,
                    F.lit(_ITEMS_PER_STRIDE - 1),
                ),
                advance,
            )

        return F.flatten(
            F.transform(
                _scan_offsets(
                    count_offset + 4, n_items / _ITEMS_PER_STRIDE, advance_stride
                ),
                scan_stride,
            )
        )

    def decode_all(offsets: Column) -> Column:
        items = F.transform(
            F.slice(offsets, 1, F.size(offsets) - 1), lambda offset: decode_item(offset)
        )
        type_error = F.raise_error("a list or map does not hold the declared type")
        return F.when(F.element_at(offsets, -1) == F.length(raw) + 1, items).otherwise(
            type_error
        )

    return bind_once(
        bind_once(_read_unsigned_int(raw, count_offset, 4), find_item_offsets),
        decode_all,
    )


def _decode_list(raw: Column, kind: DataType) -> Column:
    return _decode_items(
        raw,
        F.lit(1),
        lambda offset: _primitive_end_offset(raw, offset, kind),
        lambda offset: _decode_primitive(raw, offset, kind),
    )


def _decode_map(raw: Column, kind: MapType) -> Column:
    def is_null(offset: Column) -> Column:
        return F.substring(raw, offset, 1) == F.lit(_encode_class_id(_NULL_TYPE_TAG))

    def skip_tagged(offset: Column, data_type: DataType) -> Column:
        return F.when(is_null(offset), offset + 1).otherwise(
            _primitive_end_offset(raw, offset + 1, data_type)
        )

    def skip_entry(offset: Column) -> Column:
        return bind_once(
            skip_tagged(offset, kind.keyType),
            lambda value_offset: skip_tagged(value_offset, kind.valueType),
        )

    def decode_entries(header_offsets: Column) -> Column:
        def decode_tagged(offset: Column, data_type: DataType) -> Column:
            type_name = data_type.typeName()
            tag = F.substring(raw, offset, 1)
            if type_name in _PREDEFINED_TYPE_TAGS:
                is_expected_type = tag == F.lit(
                    _encode_class_id(_PREDEFINED_TYPE_TAGS[type_name])
                )
            else:
                declaration = F.concat(tag, F.lit(_encode_class_name(type_name)))
                size = 1 + len(_encode_class_name(type_name))
                is_expected_type = F.exists(
                    header_offsets,
                    lambda header_offset: F.substring(raw, header_offset, size)
                    == declaration,
                )
            type_error = F.raise_error("a list or map does not hold the declared type")
            return F.when(
                is_expected_type, _decode_primitive(raw, offset + 1, data_type)
            ).when(~is_null(offset), type_error)

        def decode_entry(offset: Column) -> Column:
            value = bind_once(
                skip_tagged(offset, kind.keyType),
                lambda value_offset: decode_tagged(value_offset, kind.valueType),
            )
            return F.struct(
                decode_tagged(offset, kind.keyType).alias("key"), value.alias("value")
            )

        return F.map_from_entries(
            _decode_items(
                raw, F.element_at(header_offsets, -1), skip_entry, decode_entry
            )
        )

    return bind_once(
        _scan_offsets(
            F.lit(2),
            _read_unsigned_int(raw, 1, 1),
            lambda offset: offset + 3 + _read_unsigned_int(raw, offset + 1, 2),
        ),
        decode_entries,
    )
