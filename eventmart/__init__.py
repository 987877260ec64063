"""eventmart: an e-commerce real-time warehouse on Spark.

Raw topics (behaviour logs, business-database changes, reference-table changes and
routing-rule changes) flow through three layers:

* DIM - rule-driven dimension tables mirrored from change records,
* DWD - cleaned detail facts (page views, cart adds, order lines, payments ...),
* DWS - event-time window summaries (traffic, keywords, users, sales).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so the same code runs on batch tables and, where noted, on
Structured Streaming.
"""

__version__ = "0.1.0"
