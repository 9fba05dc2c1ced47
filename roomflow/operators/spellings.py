"""Spellings of one destination that differ in case or outer spaces only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def destination_spellings(events: DataFrame) -> DataFrame:
    """Every location as written, with its events and the name to merge it under.

    Locations name the same destination if they are equal without leading and trailing
    spaces and in lower case.  Their common name is the trimmed spelling with the most
    events, the first in code-point order among equals.  Events are counted before
    anything else, so all later steps see one row per spelling.
    """
    spelt = events.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("events"))
    spelt = spelt.withColumn("trimmed", F.trim("location")).withColumn("same", F.lower("trimmed"))
    trimmed = spelt.groupBy("same", "trimmed").agg(F.sum("events").alias("events"))
    names = trimmed.groupBy("same").agg(F.min(F.struct(-F.col("events"), F.col("trimmed").alias("name"))).alias("best"))
    return spelt.join(names, "same").select("location", F.col("best.name").alias("destination"), "events")
