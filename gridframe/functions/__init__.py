"""Row-level Spark SQL expressions for use with `selectExpr`, `where` and `functions.expr`."""
