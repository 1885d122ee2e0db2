"""Data lake maintenance: freshness checks, compaction and inventory."""
