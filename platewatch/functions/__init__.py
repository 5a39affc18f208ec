"""Column expressions. All use Spark built-in functions and run inside the JVM.

Inputs are column names or SQL expression strings. Each function passes Spark a single
expression, which keeps plans with dozens of features quick to build.
"""
