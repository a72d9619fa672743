"""Scalar expression builders for parsing raw values.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``
and ``expr``. The expressions use only built-in functions that run in the JVM, never fail on invalid
input, and do not depend on the session time zone.
"""
