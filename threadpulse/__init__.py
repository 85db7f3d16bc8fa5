"""threadpulse: threaded-comment analytics on Spark.

The package answers three questions about a stream of news-article comments,
over hourly, daily, weekly and calendar-month event-time periods, both on
stored tables and on a live topic:

* which articles draw the most comments (``operators.activity``),
* how direct comments spread over the two-hour slots of the day
  (``operators.activity``),
* which users earn the most weighted likes and replies (``operators.threads``).

Around them sit the ingest and validation of raw records (``operators.ingest``),
result exports (``operators.export``), Structured Streaming jobs
(``streaming``) and the summaries of benchmark measurements
(``operators.metrics``).  Every operator is a DataFrame-in, DataFrame-out
function; ``plans.queries`` wires them to the stored tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
