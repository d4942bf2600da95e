"""Scalar expression helpers that take and return Spark SQL strings, for use with ``selectExpr`` and ``expr``.

Feature tables have hundreds of columns. With SQL strings, a projection over all of them takes a single JVM call,
whereas ``Column`` objects would need several calls per operator and column.
"""
