"""Record-level operators: payload projection, parsing, casting, renaming, preview.

They are narrow transformations that fuse into one whole-stage-codegen
stage with the scan that feeds them; the one exception is ``spread``, which
adds a round-robin shuffle if the session asks for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from stemline.config import PAYLOAD_FEATURES
from stemline.functions.payload import (
    CORRUPT,
    READING,
    allow_repeated_fields,
    field,
    is_object,
    kind_of,
    parse_reading_stages,
    row_id,
    typed,
    unwrapped,
    wrapped,
)
from stemline.functions.text import has_content, number_from_text

PARSE_PARTITIONS = "stemline.parse.partitions"


def message_values(df: DataFrame, keep: tuple[str, ...] = ("topic", "kafka_partition", "msg_offset")) -> DataFrame:
    """Keep the payload (as text) and the given envelope columns; drop null and blank payloads."""
    return df.where(has_content("value")).select(*keep, F.col("value").cast("string").alias("value"))


def spread(df: DataFrame) -> DataFrame:
    """Split a table into the number of partitions set as ``stemline.parse.partitions`` before it is parsed.

    Parsing costs far more than reading, so a table that arrives as one unsplittable file may be worth a shuffle
    first. Without the setting, and for streams, rows are parsed in the partitions in which they are scanned.
    """
    partitions = None if df.isStreaming else df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def parse_messages(df: DataFrame, value: str = "value", schema: T.StructType = READING) -> DataFrame:
    """Add the schema's payload fields (by default four measurements and the label) and the corrupt text to a log.

    Rows are kept as they are; callers decide which values to skip. The
    parse is staged so that each payload is parsed once per row.
    """
    allow_repeated_fields(df.sparkSession)
    stages, temps = parse_reading_stages(value, schema)
    out = df
    for cols in stages:
        out = out.withColumns(cols)
    return out.drop(*temps)


def landed_messages(df: DataFrame, schema: T.StructType = READING) -> DataFrame:
    """Message rows as landed readings: non-blank payloads, parsed, envelope kept."""
    parsed = parse_messages(spread(df.where(has_content("value"))), schema=schema)
    return parsed.select(
        "topic", "kafka_partition", "msg_offset", "msg_key", "ts",
        *schema.names, "value", CORRUPT,
    )


def parsed_payloads(df: DataFrame) -> DataFrame:
    """Messages with a payload, which is added as VARIANT in ``parsed``: null unless it is exactly one JSON object."""
    allow_repeated_fields(df.sparkSession)
    arrays = spread(df.where(has_content("value"))).withColumn("__w", wrapped("value")).withColumn("__v", unwrapped(F.col("__w"), "value"))
    return arrays.withColumn("parsed", F.when(is_object(F.col("__v"), "value"), F.col("__v"))).drop("__w", "__v")


def whole_messages(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Message rows with all fields of the schema, nested ones too, in the struct ``payload``; envelope and text are kept.

    The struct keeps payload fields apart from envelope columns of the same name. A value that does not fit its type
    is null; in a string field, values other than strings are kept as JSON text.
    """
    payload = F.try_variant_get("parsed", "$", f"STRUCT<{schema.toDDL()}>")
    return parsed_payloads(df).select(
        "topic", "kafka_partition", "msg_offset", "msg_key", "ts", payload.alias("payload"), "value",
        F.when(F.col("parsed").isNull(), F.col("value")).alias(CORRUPT))


def readings_in_arrays(df: DataFrame, schema: T.StructType = READING) -> DataFrame:
    """The readings of messages whose payload is one JSON array: a row for every element that is an object.

    Adds ``element_no``, the element's place in the array from 0, and the schema's fields, read as in a message of
    its own. Other messages and other elements give no row.
    """
    allow_repeated_fields(df.sparkSession)
    arrays = df.where(F.col("value").rlike(r"^\s*\[")).withColumn("__w", wrapped("value")).withColumn("__v", unwrapped(F.col("__w"), "value"))
    elements = F.when(kind_of(F.col("__v")).startswith("ARRAY"), F.col("__v").cast("array<variant>"))
    rows = arrays.select(*df.columns, F.posexplode(elements).alias("element_no", "__e"))
    found = rows.where(kind_of(F.col("__e")).startswith("OBJECT"))
    fields = found.withColumns({f"__f_{f.name}": field(F.col("__e"), f.name) for f in schema})
    return fields.select(*df.columns, "element_no", *[typed(F.col(f"__f_{f.name}"), f.dataType).alias(f.name) for f in schema])


def cast_features(df: DataFrame, cols=PAYLOAD_FEATURES) -> DataFrame:
    """Turn measurement text into doubles in place; text that is not a number becomes null.

    Columns that are already numeric are cast to double as they are.
    """
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if c not in types:
            continue
        out[c] = number_from_text(F.col(c)) if types[c] == "string" else F.col(c).cast("double")
    return df.withColumns(out)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names that are not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_features(df: DataFrame, cols=PAYLOAD_FEATURES) -> DataFrame:
    """Drop the raw feature columns (after assembly); other columns stay."""
    return df.drop(*cols)


def with_row_id(df: DataFrame, identity_cols=("topic", "kafka_partition", "msg_offset"), name: str = "row_id") -> DataFrame:
    """Add a surrogate key derived from stable identity columns, the same on every replay."""
    return df.withColumn(name, row_id(*identity_cols))


def preview(df: DataFrame, n: int = 20, order_by: str | list[str] | Column | None = None) -> DataFrame:
    """First ``n`` rows; in key order when ``order_by`` is given, so the result repeats.

    With an order Spark plans a per-partition top-n and merges the partial
    results, so no full sort is needed.
    """
    if order_by is None:
        return df.limit(n)
    keys = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    return df.orderBy(*keys).limit(n)


def unpivot_features(df: DataFrame, ids: list[str], features=PAYLOAD_FEATURES,
                     name: str = "feature", value: str = "value") -> DataFrame:
    """One row per input row and feature: the id columns, the feature name and its value."""
    return df.unpivot(ids, list(features), name, value)


def parse_json(df: DataFrame, schema, value: str = "value", corrupt: str = CORRUPT) -> DataFrame:
    """Parse JSON payloads with any declared schema; unparseable text is kept in ``corrupt``.

    The schema is declared once for the whole stream or table (see
    ``stemline.operators.profile.infer_struct`` to derive it from a sample),
    so every batch gets the same columns; fields absent from a payload are
    null. Payload fields are added next to the existing columns.
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    with_corrupt = T.StructType([*st.fields, T.StructField(corrupt, T.StringType())])
    parsed = F.from_json(F.col(value), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt})
    return df.withColumn("__p", parsed).select(*df.columns, "__p.*")
