"""How many new users come back, by the day of their first visit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_retention(events: DataFrame) -> DataFrame:
    """Per first day and number of days later: users active then, and their share of that day's new users.

    A user's active days are gathered as a set, at most one entry per calendar day
    however many events there are, so one shuffle of small rows finds each first day.
    """
    seen = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    users = seen.groupBy("user_id").agg(F.collect_set(F.to_date("timestamp")).alias("days"))
    active = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    later = F.date_diff("day", "first_day").alias("days_later")
    counts = active.groupBy("first_day", later).agg(F.count(F.lit(1)).alias("users"))
    new_users = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("new_users", new_users).withColumn("share", F.col("users") / F.col("new_users"))
