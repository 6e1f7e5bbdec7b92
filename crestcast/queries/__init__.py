"""Built-in jobs and reports that run against a folder of the standard tables.

Each query takes a SparkSession and the data folder, and returns a DataFrame. Queries that write
data also accept an `output` folder, which defaults to a new folder under `spark.checkpoint.dir`.

Queries that can be expressed in SQL have a reference implementation in DuckDB SQL, defined as a
constant next to the function. The tests compare the two results.
"""
