"""Table sources (declared schemas, Parquet and tab-separated readers) and sinks."""
