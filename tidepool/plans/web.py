"""Web server log analyses over raw ``access_log`` lines.

Lines are parsed into typed requests (rejects keep their ``line_no``), and the
hot-URL ranking counts requests per URL in 10-minute windows sliding every 5 s,
tolerating one minute of disorder: a request counts only in its windows that
had not yet closed when it arrived, judged against the largest event time among
the lines that arrived before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import seconds_ts
from tidepool.operators.progress import with_watermark
from tidepool.operators.ranking import top_n
from tidepool.operators.windows import sliding_window_counts
from tidepool.sinks.tables import publish_all
from tidepool.sources.lines import accepted, parse_access_log, rejected
from tidepool.sources.tables import read_table

TEN_MINUTES = 600
FIVE_SECONDS = 5
DISORDER = 60


def requests(lines: DataFrame) -> DataFrame:
    """Accepted requests: ``line_no, ip, user_name, event_time, method, url``."""
    return accepted(parse_access_log(lines)).select("line_no", "ip", "user_name", "event_time", "method", "url")


def access_rejects(lines: DataFrame) -> DataFrame:
    return rejected(parse_access_log(lines), "line_no")


def hot_urls(
    lines: DataFrame, size: int = TEN_MINUTES, slide: int = FIVE_SECONDS, disorder: int = DISORDER, n: int = 3
) -> DataFrame:
    """Top ``n`` URLs by hits per sliding window: ``window_end, rank, url, hits``.

    With ``M`` the largest event time among earlier-arrived accepted lines, a
    request counts only in its windows ending after ``M - disorder``.  Windows
    are counted from per-request ranges of window ends, never by expanding a
    request into its 120 windows.
    """
    r = requests(lines).select("line_no", "url", F.unix_seconds("event_time").alias("t"))
    marked = with_watermark(r, "line_no", "t", disorder, out="_wm")
    counts = sliding_window_counts(
        marked, ["url"], "t", size, slide, count_col="hits", earliest_end=F.col("_wm") + 1
    )
    ranked = top_n(counts, ["window_end"], [F.desc("hits"), F.asc("url")], n)
    return ranked.select(seconds_ts("window_end").alias("window_end"), "rank", "url", "hits")


def ingest_access_log_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    """Typed requests to the result table, unparseable lines to ``rejects``."""
    lines = read_table(spark, source_dir, "access_log")
    outputs = {"rejects": access_rejects(lines), "result": requests(lines)}
    return publish_all(spark, "ingest_access_log", outputs, results_dir)["result"]


def hot_urls_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    lines = read_table(spark, source_dir, "access_log")
    outputs = {"rejects": access_rejects(lines), "result": hot_urls(lines)}
    return publish_all(spark, "hot_urls", outputs, results_dir)["result"]


# ---------------------------------------------------------------- expected-result SQL

_REQUESTS = r"""
parts AS (SELECT line_no, line, string_split(line, ' ') AS p FROM access_log),
timed AS (
  SELECT *, CASE
      WHEN regexp_full_match(p[4], '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d') THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S')
      WHEN regexp_full_match(p[4], '\d\d/\d\d/\d\d:\d\d:\d\d:\d\d') THEN try_strptime(p[4], '%d/%m/%y:%H:%M:%S')
    END AS event_time
  FROM parts
),
requests AS (
  SELECT line_no, p[1] AS ip, p[2] AS user_name, CAST(event_time AS TIMESTAMP) AS event_time, p[6] AS method,
         p[7] AS url
  FROM timed WHERE len(p) >= 7 AND event_time IS NOT NULL
)"""

INGEST_ACCESS_LOG_SQL = f"""
WITH {_REQUESTS}
SELECT * FROM requests
"""

ACCESS_REJECTS_SQL = f"""
WITH {_REQUESTS}
SELECT line_no, line FROM access_log WHERE line_no NOT IN (SELECT line_no FROM requests)
"""

HOT_URLS_SQL = f"""
WITH {_REQUESTS},
r AS (
  SELECT line_no, url, epoch(event_time)::BIGINT AS t,
         max(epoch(event_time)::BIGINT) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM requests
),
ends AS (
  SELECT url, m, unnest(generate_series(t - ((t % 5) + 5) % 5 + 5, t - ((t % 5) + 5) % 5 + 600, 5)) AS e FROM r
),
counted AS (SELECT e, url, count(*) AS hits FROM ends WHERE m IS NULL OR e > m - 60 GROUP BY e, url),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY hits DESC, url COLLATE "C") AS rn FROM counted)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rn AS INTEGER) AS rank, url, hits FROM ranked WHERE rn <= 3
"""
