"""DataFrame operators, mostly for skewed data where Spark's built-ins send a hot key to one task.

Internal column names start with an underscore, so input columns should avoid that prefix.
"""
