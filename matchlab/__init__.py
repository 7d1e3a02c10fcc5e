"""Game-results analysis and match prediction on Apache Spark.

Subpackages: ``sources`` (schemas, readers, writers, append-only stores),
``functions`` (column expressions), ``operators`` (reusable DataFrame
operators), ``plans`` (the jobs, each taking a session and a folder of
tables) and ``streaming`` (Structured Streaming versions of the jobs).
"""

__version__ = "0.1.0"
