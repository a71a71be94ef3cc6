"""Sources (raw exports with fixed schemas) and sinks (atomic table writes, bulk JSON, CSV)."""
