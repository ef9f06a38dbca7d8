"""Payload decoding and encoding (the JSON boundary of the feed)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from collections.abc import Sequence

from pyspark.sql import types as T

from freespace.schemas import COLUMN_TO_WIRE, READING_COLUMNS, WIRE_FIELDS, WIRE_SCHEMA


#: Quotes and numbers as the JSON standard has them: no 'single quotes', no bare or quoted NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Message bytes as text; null when the bytes are not valid UTF-8."""
    v = _col(value)
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def wire_schema(columns: Sequence[str] = READING_COLUMNS) -> T.StructType:
    """The wire schema restricted to the fields behind ``columns``.

    Parsing against fewer fields is cheaper, and gives the same values for
    those fields: a field of the wrong type only ever nulls itself.
    """
    wanted = {COLUMN_TO_WIRE[c] for c in columns}
    return T.StructType([f for f in WIRE_SCHEMA.fields if f.name in wanted])


def _seal(text: Column) -> Column:
    return F.xxhash64(text)


def parse_whole(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text as struct<reading, seal>; see :func:`whole_reading`.

    Spark's parser stops at the end of the first JSON value. So the text is parsed as one
    field of an object, and a hash of the text follows in the next: if more than one value
    stands in the text, the hash isn't reached.
    """
    framed = F.concat(F.lit('{"reading":'), text, F.lit(',"seal":'), _seal(text).cast("string"), F.lit("}"))
    return F.from_json(framed, T.StructType([T.StructField("reading", schema), T.StructField("seal", T.LongType())]), STRICT_JSON)


def whole_reading(parsed: Column, text: Column) -> Column:
    """The reading of a parsed text; null unless all of the text is one JSON object."""
    return F.when(parsed["seal"] == _seal(text), parsed["reading"])


def as_variants(schema: T.StructType, fields: Sequence[str] = WIRE_FIELDS) -> T.StructType:
    """``schema`` with ``fields`` read as VARIANT, which keeps the type each value was written in."""
    return T.StructType([T.StructField(f.name, T.VariantType()) if f.name in fields else f for f in schema.fields])


def decode_reading(text, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """Decode reading JSON permissively against the ten wire fields.

    Names are case-sensitive, unknown fields are ignored, and the last of repeated
    fields counts. Text that is not one JSON object gives null; an absent or null field, or an
    int field holding a quoted number, a fraction or a value beyond the int range, is null on
    its own while the other fields are kept. A text field holding a number, boolean, object or
    array keeps that value's JSON text.
    """
    text = _col(text)
    # Binding the parsed text to a variable parses it once for all fields.
    return F.transform(F.array(parse_whole(text, schema)), lambda parsed: whole_reading(parsed, text))[0]


def reading_fields(decoded, columns: Sequence[str] = READING_COLUMNS) -> list[Column]:
    """Flat reading columns of a decoded struct, in the order of ``columns``."""
    d = _col(decoded)
    coordinates = {"longitude": d["location"]["lon"], "latitude": d["location"]["lat"]}
    return [(coordinates[c] if c in coordinates else d[COLUMN_TO_WIRE[c]]).alias(c) for c in columns]


def encode_reading() -> Column:
    """The reading columns of the current row as UTF-8 JSON bytes.

    All ten wire fields are written, nulls included, so that decoding gives
    back exactly the same columns; ``location`` is null when both coordinates
    are.
    """
    location = F.when(
        F.col("longitude").isNotNull() | F.col("latitude").isNotNull(),
        F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")),
    )
    reading = F.struct(
        F.col("facility_id").alias("grp_identifiant"),
        F.col("facility_name").alias("grp_nom"),
        F.col("status").alias("grp_statut"),
        F.col("available").alias("grp_disponible"),
        F.col("capacity").alias("grp_exploitation"),
        F.col("full_level").alias("grp_complet"),
        F.col("observed_at_text").alias("grp_horodatage"),
        F.col("object_id").alias("idobj"),
        location.alias("location"),
        F.col("availability").alias("disponibilite"),
    )
    return F.to_json(reading, {"ignoreNullFields": "false"}).cast("binary")
