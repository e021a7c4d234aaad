"""Plan-shaping helpers: bounded broadcasts, lineage cuts and session settings."""
