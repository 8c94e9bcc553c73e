"""marketlake: market prices and company filings as composable Spark jobs.

The package turns vendor price deliveries, exchange index portfolios and
regulator statement files into typed tables, and computes returns, risk,
trend, CAPM, clustering and volatility-direction models over any number of
series at once.  Every operator is a ``DataFrame -> DataFrame`` function that
can be chained with ``df.transform``; the jobs in :mod:`marketlake.plans` wire
them to the landing tables.

Layout
------
``sources``    readers of landed tables and raw files, and the table writers
``functions``  column expressions (text cleaning, number parsing, statistics)
``operators``  series windows, grouped aggregates, joins, models
``plans``      end-to-end jobs that read a folder of tables and return results
``streaming``  Structured Streaming versions of the upsert-style jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
