"""Explicit schemas of the raw event feeds.

Inputs are always read with these schemas: no inference, no header guessing.
Event times are integers since the Unix epoch in UTC (seconds, or milliseconds
for the marketing feed); ``seq`` and ``line_no`` give arrival order.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(
    ("seq", LongType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", LongType()),
    ("behavior", StringType()),
    ("ts", LongType()),
)

ACCESS_LOG = _schema(("line_no", LongType()), ("line", StringType()))

MARKETING_EVENTS = _schema(
    ("user_id", LongType()),
    ("behavior", StringType()),
    ("channel", StringType()),
    ("ts_ms", LongType()),
)

AD_CLICK_LOG = _schema(
    ("seq", LongType()),
    ("user_id", LongType()),
    ("ad_id", LongType()),
    ("province", StringType()),
    ("city", StringType()),
    ("ts", LongType()),
)

LOGIN_LOG = _schema(
    ("seq", LongType()),
    ("user_id", LongType()),
    ("ip", StringType()),
    ("event_type", StringType()),
    ("ts", LongType()),
)

SENSOR_FEED = _schema(
    ("line_no", LongType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)

TEXT_LINES = _schema(("line_no", LongType()), ("line", StringType()))

TABLES: dict[str, StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "sensor_feed": SENSOR_FEED,
    "text_lines": TEXT_LINES,
}
