"""Decoding topic messages into typed events.

A message value should be one UTF-8 JSON object holding the sixteen event
fields.  Numbers may come bare or as quoted text, extra keys such as
``adjusted_timestamp`` are ignored, and a value that is null, not UTF-8 or not
a complete JSON object yields an all-null event instead of an error.  The JSON
is parsed once per message, against an all-text schema, and the typed fields
are derived from that text.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.functions.parsing import decimal_number, event_time, integer_number
from roomflow.schema import EVENT_FIELDS

# The key that marks the end of a message while it is parsed, and its value,
# which no message can know.
_END = "_end"
_END_VALUE = uuid.uuid4().hex
_ITEMS = "_items"
_USABLE = "_usable"
_TEXT = "_text"

def payload_schema(fields=EVENT_FIELDS) -> T.StructType:
    """All-text schema of the wanted fields, plus the end mark."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in fields] + [T.StructField(_END, T.StringType())]
    )


PAYLOAD_SCHEMA = payload_schema()

# Message outcomes, tested in this order.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
BAD_TIMESTAMP = "bad_timestamp"
OK = "ok"


def typed_field(name: str, text: Column) -> Column:
    """Type one event field from its JSON text."""
    if name == "timestamp":
        return event_time(text)
    if name == "num_guests":
        return integer_number(text)
    if name in ("price", "total_price"):
        return decimal_number(text)
    return text


def _decode(df: DataFrame, text: Column, keep, fields=EVENT_FIELDS) -> DataFrame:
    """``keep`` columns, the payload text, its parsed text fields and a usable flag.

    Only ``fields`` are converted; the parser still reads every message
    whole, so a malformed message is detected whichever fields are wanted.

    A parser stops at the end of the first object, so the text is parsed as
    the first item of an array that ends with a mark: only one complete
    object gives exactly two items.

    The payload is parsed once per message.  Its fields come out of a
    generator (``explode`` of a one-element array), which filters on them
    cannot be pushed below; otherwise Catalyst would inline the JSON parse
    into every pushed-down predicate and parse each message many times.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"{_END_VALUE}"}}]'))
    items = F.from_json(listed, T.ArrayType(payload_schema(fields)), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    kept = [F.col(k[0]).alias(k[1]) if isinstance(k, tuple) else F.col(k) for k in keep]
    decoded = df.select(*kept, text.alias(_TEXT), F.explode(F.array(items)).alias(_ITEMS))
    usable = (
        F.col(_TEXT).isNotNull()
        & F.coalesce(F.is_valid_utf8(F.col(_TEXT)), F.lit(False))
        & F.coalesce(
            (F.size(_ITEMS) == 2) & F.get(_ITEMS, F.lit(0)).isNotNull() & (F.get(_ITEMS, F.lit(1))[_END] == _END_VALUE),
            F.lit(False),
        )
    )
    names = [k[1] if isinstance(k, tuple) else k for k in keep]
    first = F.get(_ITEMS, F.lit(0))
    return decoded.select(*names, *[first[f].alias(f) for f in fields], usable.alias(_USABLE))


def _typed_columns(fields=EVENT_FIELDS) -> list[Column]:
    return [typed_field(f, F.when(F.col(_USABLE), F.col(f))).alias(f) for f in fields]


def _ordered(fields) -> tuple:
    wanted = set(fields)
    return tuple(f for f in EVENT_FIELDS if f in wanted)


def parse_messages(messages: DataFrame, keep=("partition", "offset"), fields=EVENT_FIELDS) -> DataFrame:
    """One typed event per message: the columns ``keep``, then the event
    ``fields`` (all sixteen by default) in schema order.

    ``keep`` names message columns to carry along, e.g. the position
    (``partition``, ``offset``); a ``(column, alias)`` pair renames, as in
    ``("timestamp", "sent_at")`` for the send time.  Asking only for the fields
    a job uses spares converting the others.
    """
    fields = _ordered(fields)
    decoded = _decode(messages, F.col("value").cast("string"), keep, fields)
    names = [k[1] if isinstance(k, tuple) else k for k in keep]
    return decoded.select(*names, *_typed_columns(fields))


def parse_json_events(df: DataFrame, column: str = "value", keep=(), fields=EVENT_FIELDS) -> DataFrame:
    """Parse a column of JSON event text with the same rules as messages."""
    fields = _ordered(fields)
    decoded = _decode(df, F.col(column).cast("string"), keep, fields)
    return decoded.select(*keep, *_typed_columns(fields))


def with_outcome(messages: DataFrame, keep=("partition", "offset", "timestamp", "value")) -> DataFrame:
    """The message columns ``keep`` plus ``outcome``: null_value, not_json,
    bad_timestamp or ok, tested in that order."""
    carried = [(k, f"_m_{k}") for k in dict.fromkeys(tuple(keep) + ("value",))]
    decoded = _decode(messages, F.col("value").cast("string"), carried, ("timestamp",))
    outcome = (
        F.when(F.col("_m_value").isNull(), F.lit(NULL_VALUE))
        .when(~F.col(_USABLE), F.lit(NOT_JSON))
        .when(event_time(F.col("timestamp")).isNull(), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(OK))
    )
    return decoded.select(*[F.col(f"_m_{k}").alias(k) for k in keep], outcome.alias("outcome"))


def encode_events(df: DataFrame, columns, name: str = "value") -> DataFrame:
    """Encode rows as JSON objects, writing null fields as explicit ``null``."""
    body = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return df.select(body.alias(name))
