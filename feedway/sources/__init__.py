"""Sources: replayed page extractions and the Parquet landing area."""
