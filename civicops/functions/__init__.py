"""Column-expression helpers: UTC days, working days, text cleaning, formats and statuses.

Everything here builds native Spark expressions, so it stays inside whole-stage
code generation and never crosses into Python workers.
"""
