"""Reading and writing message payloads: one JSON object per message.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON
value's kind (number, string, null, object, ...). That lets one declared
schema apply exactly: a measurement is a JSON number or a string holding a
number, a label must be a JSON string, and anything that is not one JSON
object is kept as a corrupt record instead of failing the batch. All of it
runs in the JVM as column expressions; there is no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemline.config import LABEL, PAYLOAD_FEATURES
from stemline.functions.text import number_from_text

CORRUPT = "_corrupt_record"
_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let the session parse objects that name a field twice (the last one counts)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _mark(value: Column | str) -> Column:
    """Text that no payload contains: a hash of the payload itself."""
    return F.xxhash64(_col(value)).cast("string")


def wrapped(value: Column | str) -> Column:
    """Parse a payload as the first of two array elements, the second being a mark made from its text.

    Spark's parser stops after the first complete value, so text after it would go unnoticed. Here it damages the
    array or moves the mark to another place, whatever the text is.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(value), F.lit(',"'), _mark(value), F.lit('"]')))


def unwrapped(v: Column, value: Column | str) -> Column:
    """The payload of ``wrapped`` text as VARIANT; null unless the text was exactly one JSON value."""
    return F.when(F.variant_get(v, "$[1]", "string") == _mark(value), F.variant_get(v, "$[0]", "variant"))


def kind_of(v: Column) -> Column:
    """Spark's name for the kind of a VARIANT value ('STRING', 'DECIMAL(3,2)', 'VOID', ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column, raw: Column | str | None = None) -> Column:
    """True when a parsed payload is exactly one JSON object.

    With the raw text at hand the test is cheap and exact: valid JSON whose
    first non-blank character is ``{`` is an object. Without it, the kind of
    the parsed value is asked for.
    """
    if raw is not None:
        return v.isNotNull() & F.coalesce(_col(raw).rlike(r"^\s*\{"), F.lit(False))
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field of a payload as VARIANT (SQL null when missing)."""
    return F.variant_get(v, f"$.{name}", "variant")


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def is_integer(kind: Column, text: Column) -> Column:
    """Whether a number is written without fraction or exponent, from its kind and its text in the payload.

    VARIANT drops trailing zeros of decimals and keeps integers of more than 38 digits as doubles, so for these
    kinds the text decides.
    """
    unclear = (kind.startswith("DECIMAL") & kind.endswith(",0)")) | kind.isin("FLOAT", "DOUBLE")
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (unclear & text.rlike(r"^-?[0-9]+$"))


def measurement_of(fv: Column) -> Column:
    """A measurement from a field's VARIANT: a JSON number, or a string holding a number; else null."""
    k = kind_of(fv)
    return (
        F.when(is_number_kind(k), F.variant_get(fv, "$", "double"))
        .when(k == "STRING", number_from_text(F.variant_get(fv, "$", "string")))
        .otherwise(F.lit(None).cast("double"))
    )


def text_of(fv: Column) -> Column:
    """A field that must be a JSON string; null if missing, null or another kind."""
    return F.when(kind_of(fv) == "STRING", F.variant_get(fv, "$", "string"))


# The payload fields that a landed reading has unless a schema says otherwise.
READING = T.StructType([*[T.StructField(f, T.DoubleType()) for f in PAYLOAD_FEATURES], T.StructField(LABEL, T.StringType())])


def typed(fv: Column, kind: T.DataType) -> Column:
    """A field's VARIANT as a declared type; null if it holds another kind of value.

    Doubles are read as measurements. A bigint takes a JSON number without fraction or exponent that fits 64 bits,
    a string a JSON string, and a struct an object, whose fields follow the same rules.
    """
    if isinstance(kind, T.DoubleType):
        return measurement_of(fv)
    if isinstance(kind, T.StringType):
        return text_of(fv)
    if isinstance(kind, T.LongType):
        return F.when(kind_of(fv).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.variant_get(fv, "$", "bigint"))
    if isinstance(kind, T.StructType):
        inner = [typed(field(fv, f.name), f.dataType).alias(f.name) for f in kind]
        return F.when(kind_of(fv).startswith("OBJECT"), F.struct(*inner))
    raise ValueError(f"payload fields cannot be read as {kind.simpleString()}")


def parse_reading_stages(value: str = "value", schema: T.StructType = READING):
    """The reading parse as four projections, each computing its inputs once per row.

    Spark does not share a subexpression between branches of a CASE, so
    writing the parse as one expression would parse the payload once per
    field test. Staging it keeps one JSON parse and one field lookup per
    field: (1) the text as VARIANT, (2) the payload in it, (3) the object flag and each
    field's VARIANT, (4) the typed values. Returns the column maps and the
    temporary names to drop afterwards.
    """
    raw = F.col(value)
    first = {"__w": wrapped(raw)}
    inner = {"__v": unwrapped(F.col("__w"), raw)}
    second = {"__obj": is_object(F.col("__v"), raw)}
    for name in schema.names:
        second[f"__f_{name}"] = F.when(is_object(F.col("__v"), raw), field(F.col("__v"), name))
    obj = F.col("__obj")
    third = {f.name: F.when(obj, typed(F.col(f"__f_{f.name}"), f.dataType)) for f in schema}
    third[CORRUPT] = F.when(~obj, raw)
    temps = ["__w", "__v", "__obj", *[f"__f_{n}" for n in schema.names]]
    return [first, inner, second, third], temps


def value_kind(v: Column, name: str, raw: Column | str = "value") -> Column:
    """How a payload field arrives: missing, null, integer, decimal, string or other.

    ``integer`` is a JSON number written without fraction or exponent.
    """
    k = kind_of(field(v, name))
    text = F.from_json(_col(raw), "map<string,string>").getItem(name)
    return (
        F.when(k.isNull(), F.lit("missing"))
        .when(k == "VOID", F.lit("null"))
        .when(is_integer(k, text), F.lit("integer"))
        .when(is_number_kind(k), F.lit("decimal"))
        .when(k == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def _json_number(c: Column) -> Column:
    """A double as a JSON value: a number, or the string "NaN" for NaN."""
    return F.when(F.isnan(c), F.parse_json(F.lit('"NaN"'))).otherwise(c.cast("variant"))


def encode_json(cols: dict[str, Column], numeric: tuple[str, ...] = ()) -> Column:
    """One flat JSON object per row; numbers unquoted, null fields left out.

    ``numeric`` names double columns whose NaN must survive a round trip: they
    are written as numbers, with NaN as the string "NaN" (which the reading
    rules turn back into NaN), since bare NaN is not valid JSON.
    """
    parts = [(_json_number(c) if name in numeric else c).alias(name) for name, c in cols.items()]
    return F.to_json(F.struct(*parts))


def row_id(*cols: str) -> Column:
    """Stable surrogate key: lower-case hex SHA-256 of the columns joined by ':'."""
    return F.sha2(F.concat_ws(":", *[F.col(c).cast("string") for c in cols]), 256)
