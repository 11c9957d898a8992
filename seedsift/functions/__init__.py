"""Scalar helpers that take and return Spark SQL expression strings.

Jobs apply the same expression to many columns. Using strings sends a whole projection to the JVM
in one call, and lets these functions work inside ``selectExpr``, ``where`` or ``spark.sql``.
"""
