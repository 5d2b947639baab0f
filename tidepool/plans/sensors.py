"""Water-level sensor analyses over raw ``sensor_feed`` lines.

Every job parses the raw lines (comma or space separated) once, into a table that all
its outputs are made from. It sends lines that do not parse to a rejects table with their ``line_no``, and works on the accepted
readings: per-sensor sums and aggregates, event-time and arrival-time windows,
sessions, count windows, watermark and lateness reports, the late-data window
report with its too-late side output, follow-up timers and rising-level alarms.

Sums of heights are exact decimal sums converted to double at the end, so a
result never depends on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, seconds_ts
from tidepool.operators.ordered import block_of, neighbour, prior_max, row_numbers, running_aggregate
from tidepool.operators.progress import LATE, ON_TIME, TOO_LATE, lateness, with_watermark
from tidepool.operators.windows import expanded_windows
from tidepool.sinks.tables import publish, publish_all
from tidepool.sources.lines import accepted, parse_sensor_lines, rejected
from tidepool.sources.tables import read_table

DISORDER = 3  # seconds of event-time disorder the watermark allows
ALLOWED_LATENESS = 2  # seconds a fired window still accepts late readings
REPORT_WINDOW = 5  # seconds
SESSION_GAP = 3  # seconds of silence that end a session
RISE_WINDOW = 5  # seconds a run must stay uninterrupted to raise an alarm
MICROS = 1_000_000


def height_sum(c: Column | str = "height") -> Column:
    """Exact sum of heights (decimal arithmetic), returned as a double."""
    h = F.col(c) if isinstance(c, str) else c
    return F.sum(h.cast("decimal(38,12)")).cast("double")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields. Lines that come from a table of parsed ones stay as they are."""
    return lines if "accepted" in lines.columns else parse_sensor_lines(lines)


def readings(lines: DataFrame) -> DataFrame:
    """Accepted readings: ``line_no, received_at, sensor_id, ts, height``."""
    return accepted(parsed_lines(lines)).select("line_no", "received_at", "sensor_id", "ts", "height", "line")


def sensor_rejects(lines: DataFrame) -> DataFrame:
    return rejected(parsed_lines(lines), "line_no")


# ------------------------------------------------------------------ plain reports


def ingest_sensor_lines(lines: DataFrame) -> DataFrame:
    return readings(lines).select(
        "line_no", "received_at", "sensor_id", seconds_ts("ts").alias("event_time"), "height"
    )


def grouped_sum(lines: DataFrame) -> DataFrame:
    return readings(lines).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), height_sum().alias("height_sum")
    )


def _tumbling(r: DataFrame, size: int, time_expr: Column, *aggs: Column) -> DataFrame:
    grouped = r.groupBy("sensor_id", floor_to(time_expr, size).alias("_start")).agg(*aggs)
    return grouped.withColumns({"window_start": seconds_ts("_start"), "window_end": seconds_ts(F.col("_start") + size)})


def window_reduce(lines: DataFrame, size: int = 3) -> DataFrame:
    out = _tumbling(readings(lines), size, F.col("ts"), height_sum().alias("height_sum"))
    return out.select("sensor_id", "window_start", "window_end", "height_sum")


def window_aggregate(lines: DataFrame, size: int = REPORT_WINDOW) -> DataFrame:
    out = _tumbling(
        readings(lines), size, F.col("ts"), F.count(F.lit(1)).alias("readings"), height_sum().alias("height_sum")
    )
    return out.select("sensor_id", "window_start", "window_end", "readings", "height_sum")


def window_collect(lines: DataFrame, size: int = REPORT_WINDOW) -> DataFrame:
    """Each window's heights in (ts, line_no) order, with its bounds and size."""
    out = _tumbling(
        readings(lines),
        size,
        F.col("ts"),
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_list(F.struct("ts", "line_no", "height"))).alias("_contents"),
    )
    return out.select(
        "sensor_id", "window_start", "window_end", "readings", F.col("_contents.height").alias("heights")
    )


def arrival_tumbling_window(lines: DataFrame, size_seconds: int = 3) -> DataFrame:
    """Readings per sensor in tumbling windows of arrival time (``received_at``)."""
    r = readings(lines).withColumn("_t", F.unix_micros("received_at"))
    size = size_seconds * MICROS
    grouped = r.groupBy("sensor_id", floor_to("_t", size).alias("_start")).agg(F.count(F.lit(1)).alias("readings"))
    return grouped.select(
        "sensor_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + size).alias("window_end"),
        "readings",
    )


def arrival_sliding_window(lines: DataFrame, size_seconds: int = 3, slide_seconds: int = 2) -> DataFrame:
    """Readings per sensor in sliding windows of arrival time; a reading lies in
    one or two windows, so rows are expanded into their windows directly."""
    r = readings(lines).withColumn("_t", F.unix_micros("received_at"))
    windows = expanded_windows(r.select("sensor_id", "_t"), "_t", size_seconds * MICROS, slide_seconds * MICROS)
    grouped = windows.groupBy("sensor_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("readings"))
    return grouped.select(
        "sensor_id",
        F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros("window_end").alias("window_end"),
        "readings",
    )


def arrival_followups(lines: DataFrame) -> DataFrame:
    """One follow-up per sensor and arrival millisecond, as a processing-time
    timer registered by each reading would fire; requests for the same instant merge."""
    r = readings(lines)
    return r.groupBy("sensor_id", F.date_trunc("millisecond", "received_at").alias("fire_at")).agg(
        F.count(F.lit(1)).alias("requests")
    )


# ----------------------------------------------------------- sessions and counts


def session_window(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Per-sensor sessions: a reading at most ``gap`` seconds after the previous
    one joins its session.  Readings are first counted per (sensor, second), so
    the ordered steps see at most one row per second of the span."""
    per_second = readings(lines).groupBy("sensor_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    with_prev = neighbour(per_second, ["sensor_id"], ["ts"], [floor_to("ts", 3600)], [], out="_prev")
    starts = with_prev.withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("ts") - F.col("_prev.ts") > gap), 1).otherwise(0).cast("long")
    )
    numbered = running_aggregate(starts, ["sensor_id"], ["ts"], [floor_to("ts", 3600)], F.col("_new"), "_session")
    sessions = numbered.groupBy("sensor_id", "_session").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.sum("_n").alias("readings")
    )
    return sessions.select(
        "sensor_id",
        seconds_ts("_first").alias("session_start"),
        seconds_ts(F.col("_last") + gap).alias("session_end"),
        "readings",
    )


def _numbered_by_arrival(lines: DataFrame) -> DataFrame:
    r = readings(lines).select("sensor_id", "line_no", "height")
    return row_numbers(r, ["sensor_id"], ["line_no"], [block_of("line_no")], out="_k")


def count_window(lines: DataFrame, size: int = 3) -> DataFrame:
    """Sums over each sensor's consecutive groups of ``size`` readings in arrival
    order; an unfinished last group emits nothing."""
    numbered = _numbered_by_arrival(lines).withColumn("window_index", F.floor((F.col("_k") - 1) / size).cast("long"))
    groups = numbered.groupBy("sensor_id", "window_index").agg(
        F.count(F.lit(1)).alias("_size"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        height_sum().alias("height_sum"),
    )
    return groups.where(F.col("_size") == size).select(
        "sensor_id", "window_index", "first_line_no", "last_line_no", "height_sum"
    )


def sliding_count_window(lines: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a sensor (arrival order), the sum of its
    last ``size`` readings.  Reading k contributes to the emissions at the
    multiples of ``slide`` in ``[k, k + size - 1]``; no row is ever gathered with
    more than ``size`` others."""
    numbered = _numbered_by_arrival(lines)
    targets = F.filter(F.sequence(F.col("_k"), F.col("_k") + (size - 1)), lambda n: F.pmod(n, F.lit(slide)) == 0)
    spread = numbered.withColumn("_emit", F.explode(targets))
    grouped = spread.groupBy("sensor_id", "_emit").agg(
        F.max(F.when(F.col("_k") == F.col("_emit"), F.col("line_no"))).alias("line_no"),
        F.count(F.lit(1)).cast("int").alias("readings"),
        height_sum().alias("height_sum"),
    )
    return grouped.where(F.col("line_no").isNotNull()).select("sensor_id", "line_no", "readings", "height_sum")


# ------------------------------------------------------------- progress, lateness


def _with_progress(lines: DataFrame, delay: int = DISORDER) -> DataFrame:
    """Readings with ``_wm``: largest earlier-arrived event time less ``delay``."""
    r = readings(lines)
    return with_watermark(r, "line_no", "ts", delay, out="_wm").withColumns(
        {"_start": floor_to("ts", REPORT_WINDOW), "_end": floor_to("ts", REPORT_WINDOW) + REPORT_WINDOW}
    )


def _classified(lines: DataFrame) -> DataFrame:
    marked = _with_progress(lines)
    return marked.withColumn("lateness", lateness(F.col("_wm"), F.col("_end"), ALLOWED_LATENESS))


def keyed_event_context(lines: DataFrame) -> DataFrame:
    """Each reading with its key, event time and the progress seen when it is
    processed: for ascending times, the largest earlier event time less 1 ms."""
    r = readings(lines)
    marked = prior_max(r, "line_no", "ts", "_max_before")
    return marked.select(
        "line_no",
        "sensor_id",
        seconds_ts("ts").alias("event_time"),
        F.timestamp_millis(F.col("_max_before") * 1000 - 1).alias("watermark"),
    )


def lateness_per_event(lines: DataFrame) -> DataFrame:
    c = _classified(lines)
    return c.select("line_no", "sensor_id", seconds_ts("_start").alias("window_start"), seconds_ts("_wm").alias("watermark"), "lateness")


def lateness_per_batch(lines: DataFrame, period_seconds: int = 5) -> DataFrame:
    """Lateness when progress is sampled once per ``period_seconds`` of arrival
    time: the watermark is the largest event time received in earlier periods,
    less the disorder.  Progress is a small table of one row per period."""
    r = readings(lines).withColumn("_period", F.floor(F.unix_micros("received_at") / (period_seconds * MICROS)).cast("long"))
    periods = r.groupBy("_period").agg(F.max("ts").alias("_period_max"))
    progress = prior_max(periods, "_period", "_period_max", "_before").select(
        "_period", (F.col("_before") - DISORDER).alias("_wm")
    )
    joined = r.join(progress, "_period").withColumns(
        {"_start": floor_to("ts", REPORT_WINDOW), "_end": floor_to("ts", REPORT_WINDOW) + REPORT_WINDOW}
    )
    return joined.select(
        "line_no",
        "sensor_id",
        seconds_ts("_start").alias("window_start"),
        seconds_ts("_wm").alias("watermark"),
        lateness(F.col("_wm"), F.col("_end"), ALLOWED_LATENESS).alias("lateness"),
    )


def on_time_windows(lines: DataFrame) -> DataFrame:
    """Per sensor and 5 s window, readings that arrive before the watermark passes its end."""
    c = _classified(lines).where(F.col("lateness") == ON_TIME)
    grouped = c.groupBy("sensor_id", "_start").agg(F.count(F.lit(1)).alias("readings"))
    return grouped.select(
        "sensor_id", seconds_ts("_start").alias("window_start"), seconds_ts(F.col("_start") + REPORT_WINDOW).alias("window_end"), "readings"
    )


def late_events(lines: DataFrame) -> DataFrame:
    """Readings too late for their window even with the allowed lateness."""
    c = _classified(lines).where(F.col("lateness") == TOO_LATE)
    return c.select("line_no", "sensor_id", seconds_ts("ts").alias("event_time"), "height", seconds_ts("_start").alias("window_start"))


def sensor_window_report(lines: DataFrame) -> DataFrame:
    """Per sensor and window: readings counted (on time plus late), late ones,
    and how many times the window is emitted (once on time, once per late reading)."""
    c = _classified(lines).where(F.col("lateness") != TOO_LATE)
    grouped = c.groupBy("sensor_id", "_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lateness") == LATE, 1)).alias("late_readings"),
        F.max(F.when(F.col("lateness") == ON_TIME, 1).otherwise(0)).alias("_any_on_time"),
    )
    return grouped.select(
        "sensor_id",
        seconds_ts("_start").alias("window_start"),
        seconds_ts(F.col("_start") + REPORT_WINDOW).alias("window_end"),
        "readings",
        "late_readings",
        (F.col("late_readings") + F.col("_any_on_time")).cast("long").alias("emissions"),
    )


def too_late_readings(lines: DataFrame) -> DataFrame:
    """Side output of the window report: too-late readings with their values."""
    c = _classified(lines).where(F.col("lateness") == TOO_LATE)
    return c.select("line_no", "sensor_id", "ts", "height")


def late_window_revisions(lines: DataFrame) -> DataFrame:
    """Every emission of each window: one with the on-time count, then one per
    late reading, in arrival order, with the running total."""
    c = _classified(lines).where(F.col("lateness") != TOO_LATE)
    on_time = c.where(F.col("lateness") == ON_TIME).groupBy("sensor_id", "_start").agg(
        F.count(F.lit(1)).alias("_on_time")
    )
    first = on_time.select(
        "sensor_id",
        "_start",
        F.lit(1).alias("emission_no"),
        F.col("_on_time").alias("readings_so_far"),
        F.lit(None).cast("long").alias("trigger_line_no"),
    )
    late = c.where(F.col("lateness") == LATE).select("sensor_id", "_start", "line_no")
    # Late readings of one window are few: a window is open to them for 2 s.
    late_w = Window.partitionBy("sensor_id", "_start").orderBy("line_no")
    revised = late.withColumn("_j", F.row_number().over(late_w)).join(on_time, ["sensor_id", "_start"], "left")
    base = F.coalesce(F.col("_on_time"), F.lit(0))
    revisions = revised.select(
        "sensor_id",
        "_start",
        (F.col("_j") + F.when(base > 0, 1).otherwise(0)).cast("int").alias("emission_no"),
        (base + F.col("_j")).alias("readings_so_far"),
        F.col("line_no").alias("trigger_line_no"),
    )
    return first.unionByName(revisions).select(
        "sensor_id", seconds_ts("_start").alias("window_start"), "emission_no", "readings_so_far", "trigger_line_no"
    )


# ------------------------------------------------------------------ reporting gaps

SILENCE = 60  # seconds without a reading that count as a reporting gap


def sensor_gaps(lines: DataFrame, min_gap: int = SILENCE) -> DataFrame:
    """Reporting gaps: per sensor, consecutive readings (in event time) more than
    ``min_gap`` seconds apart.  Readings are first reduced to distinct
    (sensor, second) pairs, so the ordered step sees one row per second.
    ``sensor_id, gap_start, gap_end, gap_seconds``."""
    seconds = readings(lines).select("sensor_id", "ts").distinct()
    with_next = neighbour(seconds, ["sensor_id"], ["ts"], [floor_to("ts", 3600)], [], out="_next", direction="next")
    gaps = with_next.where(F.col("_next").isNotNull() & (F.col("_next.ts") - F.col("ts") > min_gap))
    return gaps.select(
        "sensor_id",
        seconds_ts("ts").alias("gap_start"),
        seconds_ts("_next.ts").alias("gap_end"),
        (F.col("_next.ts") - F.col("ts")).alias("gap_seconds"),
    )


# ---------------------------------------------------------------- level alarms


def rising_level_alarms(lines: DataFrame, rise_window: int = RISE_WINDOW) -> DataFrame:
    """One alarm per run of readings not interrupted within ``rise_window`` seconds.

    A sensor's readings in (ts, line_no) order; a reading starts a run when it is
    the sensor's first or its height is not above the previous height truncated
    toward zero.  A run alarms at start + ``rise_window`` when the next run starts
    strictly after that deadline, or no later run exists.
    """
    r = readings(lines).select("sensor_id", "line_no", "ts", "height")
    blocks = [floor_to("ts", 60)]
    with_prev = neighbour(r, ["sensor_id"], ["ts", "line_no"], blocks, ["height"], out="_prev")
    truncated = F.col("_prev.height").cast("long")
    starts = with_prev.where(F.col("_prev").isNull() | (F.col("height") <= truncated)).select("sensor_id", "line_no", "ts")
    with_next = neighbour(starts, ["sensor_id"], ["ts", "line_no"], blocks, [], out="_next", direction="next")
    deadline = F.col("ts") + rise_window
    alarms = with_next.where(F.col("_next").isNull() | (F.col("_next.ts") > deadline))
    return alarms.select("sensor_id", seconds_ts("ts").alias("run_start"), seconds_ts(deadline).alias("alarm_ts"))


# ------------------------------------------------------------------------- jobs


def read_parsed_lines(spark: SparkSession, source_dir: str, query: str, results_dir: str | None = None) -> DataFrame:
    """The sensor feed, parsed once for all outputs of ``query`` and read back from the table of parsed lines."""
    parsed = parse_sensor_lines(read_table(spark, source_dir, "sensor_feed"))
    return publish(spark, f"{query}_lines", {"result": parsed}, results_dir)


def _run(spark: SparkSession, source_dir: str, query: str, transform, results_dir: str | None, **side) -> DataFrame:
    lines = read_parsed_lines(spark, source_dir, query, results_dir)
    outputs = {"rejects": sensor_rejects(lines)}
    outputs.update({name: fn(lines) for name, fn in side.items()})
    outputs["result"] = transform(lines)
    return publish_all(spark, query, outputs, results_dir)["result"]


def ingest_sensor_lines_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "ingest_sensor_lines", ingest_sensor_lines, results_dir)


def grouped_sum_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "grouped_sum", grouped_sum, results_dir)


def window_reduce_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "window_reduce", window_reduce, results_dir)


def window_aggregate_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "window_aggregate", window_aggregate, results_dir)


def window_collect_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "window_collect", window_collect, results_dir)


def session_window_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "session_window", session_window, results_dir)


def count_window_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "count_window", count_window, results_dir)


def sliding_count_window_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "sliding_count_window", sliding_count_window, results_dir)


def arrival_tumbling_window_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "arrival_tumbling_window", arrival_tumbling_window, results_dir)


def arrival_sliding_window_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "arrival_sliding_window", arrival_sliding_window, results_dir)


def arrival_followups_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "arrival_followups", arrival_followups, results_dir)


def keyed_event_context_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "keyed_event_context", keyed_event_context, results_dir)


def lateness_per_event_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "lateness_per_event", lateness_per_event, results_dir)


def lateness_per_batch_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "lateness_per_batch", lateness_per_batch, results_dir)


def on_time_windows_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "on_time_windows", on_time_windows, results_dir)


def late_events_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "late_events", late_events, results_dir)


def late_window_revisions_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "late_window_revisions", late_window_revisions, results_dir)


def sensor_window_report_job(spark, source_dir, results_dir=None):
    """Window rows to the result, too-late readings to ``too_late``, bad lines to ``rejects``."""
    return _run(spark, source_dir, "sensor_window_report", sensor_window_report, results_dir, too_late=too_late_readings)


def sensor_gap_report_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "sensor_gap_report", sensor_gaps, results_dir)


def rising_level_alarms_job(spark, source_dir, results_dir=None):
    return _run(spark, source_dir, "rising_level_alarms", rising_level_alarms, results_dir)


# ---------------------------------------------------------------- expected-result SQL

READINGS_CTE = r"""
parsed AS (
  SELECT line_no, CAST(received_at AS TIMESTAMP) AS received_at, line,
         CASE WHEN contains(line, ',') THEN string_split(line, ',') ELSE string_split(line, ' ') END AS parts
  FROM sensor_feed
), readings AS (
  SELECT line_no, received_at, line, parts[1] AS sensor_id, TRY_CAST(parts[2] AS BIGINT) AS ts,
         TRY_CAST(parts[3] AS DOUBLE) AS height
  FROM parsed
  WHERE len(parts) >= 3 AND parts[1] <> '' AND regexp_full_match(parts[2], '\s*[+-]?[0-9]{1,11}\s*')
    AND regexp_full_match(parts[3], '\s*[+-]?([0-9]{1,9}(\.[0-9]*)?|\.[0-9]+)\s*')
)"""

CLASSIFIED_CTE = READINGS_CTE + """,
marked AS (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm,
         ts - ((ts % 5) + 5) % 5 AS s
  FROM readings
), classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < s + 5 THEN 'on_time' WHEN wm < s + 7 THEN 'late' ELSE 'too_late' END
            AS lateness
  FROM marked
)"""

INGEST_SENSOR_LINES_SQL = f"""
WITH {READINGS_CTE}
SELECT line_no, received_at, sensor_id, make_timestamp(ts * 1000000) AS event_time, height FROM readings
"""

SENSOR_REJECTS_SQL = f"""
WITH {READINGS_CTE}
SELECT line_no, line FROM sensor_feed WHERE line_no NOT IN (SELECT line_no FROM readings)
"""

GROUPED_SUM_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, count(*) AS readings, sum(height) AS height_sum FROM readings GROUP BY sensor_id
"""

WINDOW_REDUCE_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3) * 1000000) AS window_end,
       sum(height) AS height_sum
FROM (SELECT *, ts - ((ts % 3) + 3) % 3 AS s FROM readings) GROUP BY sensor_id, s
"""

WINDOW_AGGREGATE_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       count(*) AS readings, sum(height) AS height_sum
FROM (SELECT *, ts - ((ts % 5) + 5) % 5 AS s FROM readings) GROUP BY sensor_id, s
"""

WINDOW_COLLECT_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       count(*) AS readings, list(height ORDER BY ts, line_no) AS heights
FROM (SELECT *, ts - ((ts % 5) + 5) % 5 AS s FROM readings) GROUP BY sensor_id, s
"""

SESSION_WINDOW_SQL = f"""
WITH {READINGS_CTE},
flagged AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, line_no) <= 3 THEN 0 ELSE 1 END AS new
  FROM readings
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ts, line_no) AS sid FROM flagged
)
SELECT sensor_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 3) * 1000000) AS session_end, count(*) AS readings
FROM numbered GROUP BY sensor_id, sid
"""

COUNT_WINDOW_SQL = f"""
WITH {READINGS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY line_no) - 1 AS k FROM readings)
SELECT sensor_id, k // 3 AS window_index, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       sum(height) AS height_sum
FROM numbered GROUP BY sensor_id, k // 3 HAVING count(*) = 3
"""

SLIDING_COUNT_WINDOW_SQL = f"""
WITH {READINGS_CTE},
numbered AS (
  SELECT *, row_number() OVER w AS k, sum(height) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS hs
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY line_no)
)
SELECT sensor_id, line_no, CAST(least(3, k) AS INTEGER) AS readings, hs AS height_sum FROM numbered WHERE k % 2 = 0
"""

ARRIVAL_TUMBLING_WINDOW_SQL = f"""
WITH {READINGS_CTE},
t AS (SELECT sensor_id, epoch_us(received_at) AS us FROM readings)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end, count(*) AS readings
FROM (SELECT sensor_id, us - ((us % 3000000) + 3000000) % 3000000 AS s FROM t) GROUP BY sensor_id, s
"""

ARRIVAL_SLIDING_WINDOW_SQL = f"""
WITH {READINGS_CTE},
t AS (SELECT sensor_id, epoch_us(received_at) AS us FROM readings),
w AS (
  SELECT sensor_id, unnest(generate_series(
           (us - 3000000) - (((us - 3000000) % 2000000) + 2000000) % 2000000 + 2000000,
           us - ((us % 2000000) + 2000000) % 2000000, 2000000)) AS s
  FROM t
)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end, count(*) AS readings
FROM w GROUP BY sensor_id, s
"""

ARRIVAL_FOLLOWUPS_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, date_trunc('millisecond', received_at) AS fire_at, count(*) AS requests FROM readings GROUP BY 1, 2
"""

KEYED_EVENT_CONTEXT_SQL = f"""
WITH {READINGS_CTE}
SELECT line_no, sensor_id, make_timestamp(ts * 1000000) AS event_time,
       make_timestamp(max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000000 - 1000)
       AS watermark
FROM readings
"""

LATENESS_PER_EVENT_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT line_no, sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp(wm * 1000000) AS watermark,
       lateness
FROM classified
"""

LATENESS_PER_BATCH_SQL = f"""
WITH {READINGS_CTE},
r AS (SELECT *, epoch_us(received_at) // 5000000 AS period, ts - ((ts % 5) + 5) % 5 AS s FROM readings),
p AS (
  SELECT period, max(pm) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
  FROM (SELECT period, max(ts) AS pm FROM r GROUP BY period)
)
SELECT line_no, sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp(wm * 1000000) AS watermark,
       CASE WHEN wm IS NULL OR wm < s + 5 THEN 'on_time' WHEN wm < s + 7 THEN 'late' ELSE 'too_late' END AS lateness
FROM r JOIN p USING (period)
"""

ON_TIME_WINDOWS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       count(*) AS readings
FROM classified WHERE lateness = 'on_time' GROUP BY sensor_id, s
"""

LATE_EVENTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT line_no, sensor_id, make_timestamp(ts * 1000000) AS event_time, height,
       make_timestamp(s * 1000000) AS window_start
FROM classified WHERE lateness = 'too_late'
"""

SENSOR_WINDOW_REPORT_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT sensor_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE lateness = 'late') AS late_readings,
       count(*) FILTER (WHERE lateness = 'late') + max(CASE WHEN lateness = 'on_time' THEN 1 ELSE 0 END) AS emissions
FROM classified WHERE lateness <> 'too_late' GROUP BY sensor_id, s
"""

LATE_WINDOW_REVISIONS_SQL = f"""
WITH {CLASSIFIED_CTE},
ot AS (SELECT sensor_id, s, count(*) AS n0 FROM classified WHERE lateness = 'on_time' GROUP BY sensor_id, s),
lt AS (
  SELECT sensor_id, s, line_no, row_number() OVER (PARTITION BY sensor_id, s ORDER BY line_no) AS j
  FROM classified WHERE lateness = 'late'
)
SELECT sensor_id, make_timestamp(s * 1000000) AS window_start, CAST(1 AS INTEGER) AS emission_no,
       n0 AS readings_so_far, CAST(NULL AS BIGINT) AS trigger_line_no
FROM ot
UNION ALL
SELECT lt.sensor_id, make_timestamp(lt.s * 1000000), CAST(j + CASE WHEN coalesce(n0, 0) > 0 THEN 1 ELSE 0 END AS INTEGER),
       coalesce(n0, 0) + j, line_no
FROM lt LEFT JOIN ot USING (sensor_id, s)
"""

RISING_LEVEL_ALARMS_SQL = f"""
WITH {READINGS_CTE},
p AS (SELECT *, lag(height) OVER (PARTITION BY sensor_id ORDER BY ts, line_no) AS ph FROM readings),
st AS (SELECT sensor_id, ts, line_no FROM p WHERE ph IS NULL OR height <= trunc(ph)),
nx AS (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, line_no) AS nts FROM st)
SELECT sensor_id, make_timestamp(ts * 1000000) AS run_start, make_timestamp((ts + 5) * 1000000) AS alarm_ts
FROM nx WHERE nts IS NULL OR nts > ts + 5
"""

SENSOR_GAP_REPORT_SQL = f"""
WITH {READINGS_CTE},
seconds AS (SELECT DISTINCT sensor_id, ts FROM readings),
nx AS (SELECT sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS nts FROM seconds)
SELECT sensor_id, make_timestamp(ts * 1000000) AS gap_start, make_timestamp(nts * 1000000) AS gap_end,
       nts - ts AS gap_seconds
FROM nx WHERE nts - ts > 60
"""
