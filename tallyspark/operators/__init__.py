"""Domain-free operators over DataFrames: profiling, deduplication, statistics,
numbering and integrity checks."""
