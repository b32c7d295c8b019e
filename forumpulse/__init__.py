"""forumpulse: forum web-traffic analytics on Spark.

Reads Apache access logs (from a Kafka topic, a topic archive or rotated files),
turns them into visit facts, and publishes per-window reports of the hottest
sections, the hottest articles and the visits of every client address, in batch
and in Structured Streaming with the same DataFrame code.
"""

__version__ = "0.1.0"
