"""JSON text for sample offenders in the check log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps in samples: a space between date and time and six fraction digits.
SAMPLE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

JSON_OPTIONS = {"ignoreNullFields": "false"}


def sample_timestamp(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, SAMPLE_TS_FORMAT)


def json_object(*fields: tuple[str, Column]) -> Column:
    """One JSON object with the given keys in order; null values are kept."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields]), JSON_OPTIONS)


def json_array(objects: Column) -> Column:
    """Join an array of JSON object texts into one JSON array text."""
    return F.concat(F.lit("["), F.array_join(objects, ", "), F.lit("]"))
