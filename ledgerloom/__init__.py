"""ledgerloom: a Spark-native retail sales warehouse.

It reads raw sales files (in batch or as a stream), splits clean lines from
rejected ones, gates each file on a data-quality suite, keeps type 2 customer
and product dimensions with an incrementally loaded fact table, and publishes
dated mart snapshots plus a daily load report.  Everything is expressed with
DataFrame, Spark SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
