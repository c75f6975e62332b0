"""Whole-row expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON writer options: keep NULL fields, write instants in UTC to the
# microsecond so that parsing the text gives back the row.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def row_to_json(*columns: str) -> Column:
    """A JSON object holding the named columns, NULL fields included."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)
