"""JSON decoding and encoding of records and API answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Schema of the parts of a weather answer the jobs read.
WEATHER_BODY_SCHEMA = (
    "coord STRUCT<lon: DOUBLE, lat: DOUBLE>, "
    "weather ARRAY<STRUCT<id: BIGINT, main: STRING, description: STRING, icon: STRING>>, "
    "main STRUCT<temp: DOUBLE, feels_like: DOUBLE>, "
    "wind STRUCT<speed: DOUBLE, deg: DOUBLE>, dt BIGINT, cod BIGINT"
)


def unwrap_once(body: Column | str) -> Column:
    """Remove one layer of string encoding: a body that is a JSON string holding
    JSON becomes the inner text; any other body is returned as it is."""
    body = F.col(body) if isinstance(body, str) else body
    trimmed = F.ltrim(body)
    # Parse the string as the only field of a wrapper object to decode its escapes.
    inner = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v STRING")["v"]
    return F.when(trimmed.startswith('"'), inner).otherwise(body)


def json_records_decode(body: Column | str, schema: StructType | str) -> Column:
    """A JSON array of objects as ``ARRAY<STRUCT>``; use with ``inline`` to get rows.

    A record missing a field gives NULL there.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return F.from_json(unwrap_once(body), ArrayType(schema))


def json_records_encode(records: Column) -> Column:
    """An array of structs as JSON text with NULL fields written as ``null``."""
    return F.to_json(records, {"ignoreNullFields": "false"})


def json_array_length(body: Column | str) -> Column:
    """Number of records in a JSON array body after unwrapping one string layer;
    NULL when the body is not an array."""
    return F.json_array_length(unwrap_once(body))


def flatten_weather(body: Column | str) -> dict[str, Column]:
    """Flattened weather fields of an answer body.

    The body is unwrapped once when it was encoded twice.  Missing fields and an
    empty ``weather`` array give NULL instead of failing.
    """
    parsed = F.from_json(unwrap_once(body), WEATHER_BODY_SCHEMA)
    first = F.get(parsed["weather"], 0)
    return {
        "weather_descr": first["description"],
        "weather": first["main"],
        "temp": parsed["main"]["temp"],
        "feels_like": parsed["main"]["feels_like"],
        "wind_speed": parsed["wind"]["speed"],
        "lat": parsed["coord"]["lat"],
        "lng": parsed["coord"]["lon"],
    }
