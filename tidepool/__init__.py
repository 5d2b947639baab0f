"""tidepool: event analytics on Spark DataFrames and Structured Streaming.

The package is a library of plain ``DataFrame -> DataFrame`` functions for a web
shop's event feeds: clickstream rankings, page-view and visitor counts, marketing
and ad-click metrics with click capping, failed-login and water-level alerts,
lateness handling and word counts.  Every analysis is declared with the
DataFrame API so Catalyst can prune, push down and plan it; Python runs inside
tasks only in the user-function operators.

Layout:

* ``sources``   - explicit schemas, table readers and raw-line parsers
* ``functions`` - column expressions (epoch time, tokens, bitmap offsets)
* ``operators`` - reusable distributed operators (windows, ranking, ordered
  running totals, progress/lateness, distinct counts, routing, user functions)
* ``plans``     - the analyses, each a pure transform plus a job that reads
  its inputs and publishes its outputs
* ``streaming`` - the same analyses as Structured Streaming queries
* ``sinks``     - result tables and external delivery (messages, hashes, documents)
"""

__version__ = "0.1.0"
