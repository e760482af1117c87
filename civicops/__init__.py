"""civicops: Spark DataFrame and Structured Streaming operators for service-case
reporting and content-platform operations.

Operators take DataFrames and column names and return DataFrames; the plans
package binds them to stored tables, and the streaming package keeps selected
reports current from event streams.
"""

__version__ = "0.1.0"
