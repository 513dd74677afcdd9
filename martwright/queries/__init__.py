"""Built-in queries with the signature ``query(spark, input_folder) -> DataFrame``.

Each query computes one table or report directly from a folder of raw inputs. Queries that wrap a load
job run it against a new warehouse in the shared scratch folder and return the stored output. The
``sql`` folder contains the equivalent DuckDB SQL.
"""
