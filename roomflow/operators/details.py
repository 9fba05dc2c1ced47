"""The nested export's detail map: its key set and its flattening."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.schema import HEADER_FIELDS


def detail_keys(nested: DataFrame) -> DataFrame:
    """Distinct detail keys, null-valued ones included, numbered 1, 2, ... in
    code-point order.  The key vocabulary is the flat header, so it is tiny
    and numbering it in one ordered window is cheap."""
    keys = nested.select(F.explode(F.map_keys("event_details")).alias("key")).distinct()
    return keys.select(F.row_number().over(Window.orderBy("key")).cast("int").alias("position"), "key")


def detail_key_list(nested: DataFrame) -> list[str]:
    """The detail keys in order, as a list, to fix a flat schema."""
    return [r.key for r in detail_keys(nested).orderBy("position").collect()]


def flatten_details(nested: DataFrame, keys=None) -> DataFrame:
    """One text column per detail key: the map's value, null when the key is
    absent or its value is null."""
    keys = detail_key_list(nested) if keys is None else list(keys)
    return nested.select(
        *[F.col(h) for h in HEADER_FIELDS],
        *[F.try_element_at("event_details", F.lit(k)).alias(k) for k in keys],
    )


def nest_details(flat: DataFrame, keys) -> DataFrame:
    """The inverse of flattening: gather non-null detail columns into a map."""
    entries = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in keys]),
            lambda e: e["value"].isNotNull(),
        )
    )
    return flat.select(*[F.col(h) for h in HEADER_FIELDS], entries.alias("event_details"))
