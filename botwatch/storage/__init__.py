"""Output storage: retry-safe Parquet tables and the shared scratch folder."""
