"""sparkwell: Spark-native jobs for dispatch-report analytics, rating-based
recommendation and live post sentiment.

Every job is a DataFrame plan: sources declare schemas, column functions stay
inside the JVM (no Python UDFs on the hot path), and aggregations are written so
Spark can combine partially before it shuffles.
"""

__version__ = "0.1.0"
