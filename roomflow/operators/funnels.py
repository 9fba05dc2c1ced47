"""Ordered funnels: how far the sessions get through a list of steps.

A stretch of a session is summed up by one small table: the depth that a
session has after the stretch, for every depth that it may have before.  Such
tables combine in order, so a session may be cut anywhere.  All events are
sorted once over the cluster, each task sums up its part of every session, and
the few tables of a session are applied one after the other.  However many
events a session holds, they are spread over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.operators.sessions import ORDER_COLUMNS, ordered_events
from roomflow.schema import DEFAULT_FUNNEL, SEARCH
from roomflow.session import materialize

_PIECES = "session_id string, piece bigint, depths array<tinyint>, location string"


def combined(tables: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Combine the depth tables of each run, first to last, into one per run.

    ``runs`` numbers the runs of neighbouring rows from 0.  Neighbours are joined
    in pairs until one table of each run is left.
    """
    while len(runs) and len(runs) > runs[-1] + 1:
        place = np.arange(len(runs)) - np.searchsorted(runs, runs)
        first = np.flatnonzero(place % 2 == 0)
        paired = np.append(runs, -1)[first + 1] == runs[first]
        joined = tables[first]
        joined[paired] = np.take_along_axis(tables[first[paired] + 1], joined[paired], axis=1)
        tables, runs = joined, runs[first]
    return tables


def _pieces(n_steps: int):
    depth = np.arange(n_steps + 1)

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last session of a batch may go on in the next one, so it is held back as that batch's first row.
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            session, piece, location = (batch.column(c) for c in ("session_id", "piece", "location"))
            steps = batch.column("steps").to_numpy()
            tables = (depth + (steps[:, None] >> depth & 1)).astype(np.int8)
            if held is not None:
                session, piece, location = (pa.concat_arrays([h, c]) for h, c in zip(held[:3], (session, piece, location), strict=True))
                tables = np.concatenate([held[3], tables])
            changes = pc.not_equal(session.slice(1), session.slice(0, len(session) - 1)).to_numpy(zero_copy_only=False)
            runs = np.append(0, np.cumsum(changes))
            starts = np.searchsorted(runs, np.arange(runs[-1] + 1))
            named = np.flatnonzero(location.is_valid().to_numpy(zero_copy_only=False))
            with_name, at = np.unique(runs[named], return_index=True)
            first_named = np.full(len(starts), -1)
            first_named[with_name] = named[at]
            columns = (session.take(pa.array(starts)), piece.take(pa.array(starts)), location.take(pa.array(first_named, mask=first_named < 0)))
            tables = combined(tables, runs)
            yield _rows(columns, tables, 0, len(starts) - 1)
            held = (*(c.slice(len(starts) - 1) for c in columns), tables[-1:])
        if held is not None:
            yield _rows(held[:3], held[3], 0, 1)

    def _rows(columns, tables: np.ndarray, start: int, end: int) -> pa.RecordBatch:
        session, piece, location = (c.slice(start, end - start) for c in columns)
        rows = tables[start:end]
        depths = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (n_steps + 1)), pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([session, piece, depths, location], ["session_id", "piece", "depths", "location"])

    return summed_up


def funnel_depths(events: DataFrame, steps=DEFAULT_FUNNEL, order=ORDER_COLUMNS) -> DataFrame:
    """Per session with at least one ordered event: ``depth``, the largest k such
    that steps 1..k occur in that order (other events may fall between), and
    ``location``, the destination of its first search that names one.

    A type may stand for several steps; at most 62 steps.  Events without a
    session or an event time are left out.
    """
    if len(steps) > 62:
        raise ValueError("a funnel has at most 62 steps")
    matches = sum((F.when(F.col("event_type") == step, F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint") for k, step in enumerate(steps)), F.lit(0).cast("bigint"))
    location = F.when(F.col("event_type") == SEARCH, F.col("location")) if "location" in events.columns else F.lit(None)
    # Sorting over the cluster reads its input twice, so the parsed events are stored once, narrowed to what is needed.
    narrow = materialize(ordered_events(events).select("session_id", *order, matches.alias("steps"), location.cast("string").alias("location")))
    place = ["session_id", *order]
    in_order = narrow.repartitionByRange(*place).sortWithinPartitions(*place)
    pieces = in_order.select("session_id", F.spark_partition_id().cast("bigint").alias("piece"), "steps", "location").mapInArrow(_pieces(len(steps)), _PIECES)
    # A session has one table for each task that held a part of it.
    tables = pieces.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("piece", "depths", "location"))).alias("pieces"))
    named = F.filter("pieces", lambda piece: piece["location"].isNotNull())
    return tables.select(
        "session_id",
        F.aggregate("pieces", F.lit(0), lambda depth, piece: F.get(piece["depths"], depth).cast("int")).alias("depth"),
        F.get(named, F.lit(0))["location"].alias("location"),
    )


def funnel(events: DataFrame, steps=DEFAULT_FUNNEL) -> DataFrame:
    """Sessions per funnel depth 0..len(steps), zero counts included."""
    depths = range(len(steps) + 1)
    counts = funnel_depths(events.drop("location"), steps).agg(*[F.count_if(F.col("depth") == k).alias(f"at_{k}") for k in depths])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("depth"), F.col(f"at_{k}").alias("sessions")) for k in depths])))


def funnel_by_destination(events: DataFrame, steps=DEFAULT_FUNNEL) -> DataFrame:
    """Funnel depth counts split by the destination a session first searched."""
    return funnel_depths(events, steps).groupBy("location", "depth").agg(F.count(F.lit(1)).alias("sessions"))
