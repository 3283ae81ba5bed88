"""Structured Streaming jobs over arriving raw records.

Each job reads a folder of Parquet files as they arrive, keeps its state in the
checkpoint (Spark's state store), writes through exactly-once sinks and can be
restarted from its checkpoint without losing or repeating rows. Event-time
watermarks bound state: rows more than the allowed lateness behind the largest
time seen are late.
"""
