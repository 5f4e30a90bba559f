"""A Spark sales mart: delivered sales files to a star schema, integrity checks and reports."""
