"""Data sources and sinks: tables, lake zones, log files and the message bus."""
