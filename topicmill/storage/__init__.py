"""Storage layer: Parquet result tables on any file system that Spark supports."""
