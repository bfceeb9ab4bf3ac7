"""Column expressions for JSON, amounts, dates, search responses and planar geometry.

Builders take and return Spark SQL strings for use with ``selectExpr``, ``where`` and ``F.expr``. Nested array
lambdas are more readable in SQL, and Spark parses one string much faster than it builds the same expression tree
through Column API calls. An argument may be repeated in the generated SQL, so pass column names rather than
expensive expressions.
"""
