"""Scalar expressions built as Spark SQL strings.

SQL strings can be nested inside SQL lambdas and are sent to the JVM in a single call regardless of
depth. Pass the results to ``selectExpr``, ``where`` or ``functions.expr``. All expressions are
independent of the session time zone and ANSI mode.
"""
