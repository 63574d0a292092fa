"""End-to-end jobs. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Jobs that also write tables or files take an `output_dir`. Rerunning with the same `output_dir`
overwrites or resumes the outputs; if it is omitted, the job writes to a new folder under
`spark.checkpoint.dir`. Each module has a companion module of DuckDB SQL reference queries, which
the tests use to verify the jobs' results.
"""
