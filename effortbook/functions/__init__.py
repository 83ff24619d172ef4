"""Scalar functions that take and return Spark SQL expression strings.

Use them in `selectExpr`, `where` or `F.expr`. The expressions use only built-in functions, return null for
invalid input instead of failing, and do not depend on the session time zone. A SQL string reaches the
JVM in one Py4J call, whereas a tree of `Column` objects takes a dozen calls per node.
"""
