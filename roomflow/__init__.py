"""roomflow: clickstream analytics for a hotel-booking site on Apache Spark.

Events arrive as JSON messages on a topic, as a flat CSV export or as a nested
JSON Lines export.  The package parses and normalises them, computes
per-destination window statistics in batch and in Structured Streaming,
archives raw events, answers report queries, prepares exports for replay and
analyses sessions and funnels.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the same
code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
