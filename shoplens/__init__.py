"""shoplens: event-time analytics for an online shop, built on Spark DataFrames.

The library turns five raw feeds (behaviour lines, web access logs, login
attempts, order events and payment receipts) into typed events, then answers
the shop's operational questions on them:

* which items and URLs are hottest in every sliding window,
* which users fail two logins in a row within seconds,
* which orders were paid in time and which timed out,
* which payments pair up with the provider's receipts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators (aggregation, windows, joins), so Catalyst
plans it and the work scales with the cluster.  Streaming variants live in
:mod:`shoplens.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
