"""Streaming ingestion and analytics of keyed car listings on Spark.

Listings land as CSV files, travel as JSON messages, and are kept as a
last-write-wins table keyed by ``rowkey.<model>.<price>.<mileage>``.  The
package holds the column expressions (``functions``), readers and decoders
(``sources``), reusable DataFrame operators (``operators``), the streaming
jobs and the keyed-table store (``streaming``), and the named queries built
from them (``plans``).
"""

__all__ = ["schema"]
