"""DataFrame -> DataFrame building blocks: joins, windows, upserts and data checks."""
