"""sitepulse: Spark jobs over question-and-answer site dumps.

The package finds and stages dump archives, parses their XML tables, cleans
posts and computes per-user and per-site activity, in batch or with
Structured Streaming. Every job is a DataFrame plan; paths, clocks and
connection settings are always arguments.
"""

__all__ = ["jobs"]
