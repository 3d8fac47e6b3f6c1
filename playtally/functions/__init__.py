"""Column expressions that use only built-in Spark functions and are independent of session time zone and ANSI mode.

Most take a column name or SQL expression and are built as SQL strings. They are applied to dozens of columns
at a time, and a SQL string needs one JVM call per expression instead of one per operator.
"""
