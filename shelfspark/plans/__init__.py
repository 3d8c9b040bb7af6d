"""Predefined queries over a data directory.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that also
write tables use `out_dir`, defaulting to a new shared directory. Queries that serve a model load
the latest one under `model_dir`, falling back to the model saved in the data directory.

Each module has a companion `<module>_sql` with DuckDB SQL equivalents of its exact queries.
"""
