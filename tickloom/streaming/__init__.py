"""Structured Streaming jobs that consume the message bus and tail log files.

No job uses a watermark, because late messages must always be counted. Aggregates per symbol or log
file are kept in Spark's state store. Aggregates whose key space grows over time (bars, stories) are
merged into their date-partitioned tables instead, so that streaming state stays bounded.
"""
