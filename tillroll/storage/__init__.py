"""Storage layer: scratch space, versioned Parquet tables, CSV extracts and the warehouse."""
