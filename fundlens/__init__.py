"""fundlens: mutual-fund analytics on Spark.

The package cleans raw fund feeds (NAV histories, index closes, investor
transactions, portfolio holdings, factsheets and NAV API payloads), loads them
into a star schema, and computes returns, risk, scorecards, peer
recommendations, investor and portfolio analytics.  Every operator is a
DataFrame -> DataFrame function built from Spark's own expressions, so the
same code runs on a laptop or on a cluster.

Layout:
    sources    declared schemas, table readers and writers, payload parsing,
               the calendar dimension
    functions  Column builders (text normalisation, statistics)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs taking (spark, source_dir)
    streaming  Structured Streaming jobs over the same sources
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
