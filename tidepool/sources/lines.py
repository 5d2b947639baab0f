"""Parsers of raw text lines into typed rows, with rejects.

Parsing is column expressions only (``split``, ``get``, ``try_cast``,
``try_to_timestamp``), so it runs inside whole-stage code generation and never
fails a job: a line that does not parse gets ``accepted = false`` and is routed
to a rejects output together with its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: Whole seconds and decimal heights as sensors write them. The lengths keep every accepted
#: value within the range of timestamps and of exact decimal sums.
SECONDS_TEXT = r"\s*[+-]?[0-9]{1,11}\s*"
HEIGHT_TEXT = r"\s*[+-]?([0-9]{1,9}(\.[0-9]*)?|\.[0-9]+)\s*"
WHOLE_NUMBER = r"[+-]?[0-9]{1,19}"
WHOLE_SECONDS = r"[+-]?[0-9]{1,11}"
ACCESS_TIME_LONG = "dd/MM/yyyy:HH:mm:ss Z"  # four-digit year
ACCESS_TIME_SHORT = "dd/MM/yy:HH:mm:ss Z"  # two-digit year, meaning 20yy


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, F.lit(i))


def _number(text: Column, pattern: str, kind: str) -> Column:
    return F.when(F.rlike(text, F.lit(f"^{pattern}$")), text.try_cast(kind))


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``sensor_id``, ``ts`` (epoch seconds), ``height`` and ``accepted``.

    A line splits on commas if it holds one, else on single spaces; fields 0-2
    are sensor id, whole-second time and decimal height, and extra fields are
    ignored.  Fewer than three fields, an empty id, or a time or height that is
    not a plain number (``NaN``, ``2.5d``, ``1e30``) or out of range rejects the line.
    """
    line = F.col(line_col)
    parts = F.when(F.instr(line, ",") > 0, F.split(line, ",", -1)).otherwise(F.split(line, " ", -1))
    parsed = lines.withColumns(
        {
            "_parts": parts,
        }
    ).withColumns(
        {
            "sensor_id": _field(F.col("_parts"), 0),
            "ts": _number(_field(F.col("_parts"), 1), SECONDS_TEXT, "bigint"),
            "height": _number(_field(F.col("_parts"), 2), HEIGHT_TEXT, "double"),
        }
    )
    accepted = (
        (F.size("_parts") >= 3)
        & (F.col("sensor_id") != "")
        & F.col("ts").isNotNull()
        & F.col("height").isNotNull()
    )
    return parsed.withColumn("accepted", F.coalesce(accepted, F.lit(False))).drop("_parts")


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ip``, ``user_name``, ``event_time`` (UTC timestamp), ``method``,
    ``url`` and ``accepted``.

    Fields split on single spaces: 0 address, 1 user, 3 time, 5 method, 6 url;
    later fields are ignored.  The time is ``dd/MM/yyyy:HH:mm:ss`` or the same
    with a two-digit year meaning 20yy, always UTC.  Fewer than seven fields or
    an impossible time rejects the line.
    """
    parts = F.split(F.col(line_col), " ", -1)
    stamp = F.concat(_field(parts, 3), F.lit(" +0000"))
    when = F.coalesce(
        F.try_to_timestamp(stamp, F.lit(ACCESS_TIME_LONG)),
        F.try_to_timestamp(stamp, F.lit(ACCESS_TIME_SHORT)),
    )
    parsed = lines.withColumns(
        {
            "ip": _field(parts, 0),
            "user_name": _field(parts, 1),
            "event_time": when,
            "method": _field(parts, 5),
            "url": _field(parts, 6),
        }
    )
    accepted = (F.size(parts) >= 7) & F.col("event_time").isNotNull()
    return parsed.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def parse_delimited_lines(lines: DataFrame, fields: StructType, line_col: str = "line") -> DataFrame:
    """Add the columns of ``fields`` and ``accepted``, taking a line's comma-separated fields by
    position.

    There is no quoting, trimming or case change, and extra fields are ignored. A missing
    field rejects the line, and so does a bigint field that isn't a whole number in range.
    ``ts`` holds epoch seconds. An empty text field stays empty text.
    """
    parts = F.split(F.col(line_col), ",", -1)
    columns, good = {}, F.size(parts) >= len(fields)
    for i, field in enumerate(fields):
        value = _field(parts, i)
        if isinstance(field.dataType, LongType):
            value = _number(value, WHOLE_SECONDS if field.name == "ts" else WHOLE_NUMBER, "bigint")
            good = good & value.isNotNull()
        columns[field.name] = value
    return lines.withColumns({**columns, "accepted": F.coalesce(good, F.lit(False))})


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("accepted"))


def rejected(parsed: DataFrame, position_col: str, line_col: str = "line") -> DataFrame:
    """The rejects output: position and raw text of every line that did not parse."""
    return parsed.where(~F.col("accepted")).select(position_col, line_col)
