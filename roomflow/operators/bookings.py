"""The booking ledger: one line per booking, with re-sent messages counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.schema import CANCEL_BOOKING, COMPLETE_BOOKING

LEDGER_FIELDS = ("user_id", "hotel_id", "location", "check_in_date", "check_out_date", "total_price")


def booking_ledger(events: DataFrame) -> DataFrame:
    """One row per booking id with its status: booked, cancelled, or unmatched for a
    cancellation whose booking is not there.

    ``events`` are parsed messages with their event types as sent, their position and
    ``sent_at``.  All details come from the booking message that was sent first, so a
    message that is sent again later changes nothing, and the order in which a booking
    and its cancellation arrive does not matter.  Copies are combined before the
    shuffle, so a booking id on a large share of all messages stays one small row a task.
    """
    booked, cancelled = F.col("event_type") == COMPLETE_BOOKING, F.col("event_type") == CANCEL_BOOKING
    first = F.struct("sent_at", "partition", "offset", *LEDGER_FIELDS, F.col("timestamp").alias("booked_at"))
    lines = (
        events.where(F.col("booking_id").isNotNull() & (booked | cancelled))
        .groupBy("booking_id")
        .agg(
            F.min(F.when(booked, first)).alias("booking"),
            F.count_if(cancelled).alias("cancellations"),
            F.min(F.when(cancelled, F.col("timestamp"))).alias("cancelled_at"),
        )
    )
    status = (
        F.when(F.col("booking").isNull(), "unmatched").when(F.col("cancellations") > 0, "cancelled").otherwise("booked")
    )
    details = [f"booking.{name}" for name in (*LEDGER_FIELDS, "booked_at")]
    return lines.select("booking_id", status.alias("status"), *details, "cancelled_at")
