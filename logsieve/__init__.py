"""logsieve: threat analytics over HTTP access logs, built on Spark DataFrames.

The package turns raw W3C extended access-log lines into a normalized request
table, derives three attack signals from it (SQL-injection signatures in query
strings, per-second request floods, and server errors followed by a success on
the same client and URL), and combines them into client and URL scores,
rankings and chart data.  Every operator is a DataFrame-to-DataFrame function
made of Spark built-in expressions, so Catalyst plans, prunes and pushes down
the whole chain.
"""

__version__ = "0.1.0"
