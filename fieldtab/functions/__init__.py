"""Column expressions: built from ``pyspark.sql.functions`` so they stay in generated code."""
