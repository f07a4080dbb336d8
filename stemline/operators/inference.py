"""One schema for all payloads of a message log, nested objects and arrays included."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemline.operators.records import parsed_payloads


def _landing_type(found: T.DataType) -> T.DataType:
    """The type in which a field is landed, from the type that Spark finds common to its values."""
    if isinstance(found, T.StructType) and found.fields:
        return T.StructType([T.StructField(f.name, _landing_type(f.dataType)) for f in sorted(found, key=lambda f: f.name)])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_landing_type(found.elementType))
    if isinstance(found, (T.LongType, T.BooleanType)):
        return found
    if isinstance(found, (T.DecimalType, T.DoubleType, T.FloatType)):
        return T.DoubleType()
    return T.StringType()


def infer_payload_schema(messages: DataFrame) -> T.StructType:
    """The fields of all payloads that are JSON objects, each with a type that holds every value of the field.

    Integers of 64 bits give bigint, other numbers double. Booleans, arrays and objects keep their kind, and their
    contents follow the same rules. Mixed kinds, objects without any field and fields that are always null give
    string. Names are exact, so names that differ in case are different fields. The order of messages is irrelevant:
    Spark merges the types as an aggregation, so no payload reaches the driver.
    """
    found = parsed_payloads(messages).agg(F.schema_of_variant_agg("parsed")).first()[0]
    # Spark's name for a struct of this kind differs from the one in its schema language; quoted field names stay.
    ddl = re.sub(r"`(?:[^`]|``)*`|\bOBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    merged = T.StructType.fromDDL(f"payload {ddl}")["payload"].dataType
    landed = _landing_type(merged)
    return landed if isinstance(landed, T.StructType) else T.StructType()
