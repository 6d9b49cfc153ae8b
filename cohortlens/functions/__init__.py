"""Column-level functions: parsing, recoding and classification as Spark expressions."""
