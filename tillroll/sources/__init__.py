"""The shop's raw source tables: declared schemas, readers and order line validation rules."""
