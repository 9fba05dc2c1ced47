"""Building message tables from made-up event dicts."""

import json
from datetime import datetime, timedelta

from roomflow.schema import MESSAGE_SCHEMA


def message_rows(payloads, start=datetime(2025, 6, 13, 12, 0, 0), partition=0, step_seconds=1):
    """One topic record per payload (dict, bytes or None), offsets from 0."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps(p).encode("utf-8")
        elif isinstance(p, str):
            value = p.encode("utf-8")
        else:
            value = p
        rows.append((partition, i, start + timedelta(seconds=i * step_seconds), 0, "t", None, value))
    return rows


def messages_df(spark, payloads, **kw):
    return spark.createDataFrame(message_rows(payloads, **kw), MESSAGE_SCHEMA)
