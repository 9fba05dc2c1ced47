"""Randomised round trips: any text survives encoding, CSV and JSON Lines."""

import collections
import random


from roomflow.operators import replay
from roomflow.schema import EVENT_FIELDS, NESTED_EVENT_SCHEMA
from roomflow.sources import files
from roomflow.sources.messages import parse_json_events

# Made-up text: quotes, separators, escapes, control and non-ASCII characters.
ALPHABET = list('abcXYZ019 ,;"\'\\/\t\n\r{}[]:') + ["é", "ß", "Ω", "東", "🙂", " ", "\u0001"]


def _text(rng, blank_share=0.2):
    if rng.random() < blank_share:
        return ""
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40)))


def _rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cells = {f: _text(rng) for f in EVENT_FIELDS}
        cells["timestamp"] = f"2026-03-0{1 + i % 9}T0{i % 10}:1{i % 6}:2{i % 10}" + (".123456" if i % 3 else "")
        cells["num_guests"] = rng.choice(["1", "12", "NA", "", " 3", "4.0"])
        cells["price"] = rng.choice(["80", "361.50", "N/A", "", "1e2"])
        cells["total_price"] = rng.choice(["100.0", "", "null", "-2.5"])
        rows.append(tuple(cells[f] for f in EVENT_FIELDS))
    return rows


def _flat(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in EVENT_FIELDS))


def test_encoded_messages_parse_back_exactly(spark):
    rows = _rows(1)
    typed = replay.blanks_to_null(replay.typed_flat_events(_flat(spark, rows)))
    rebased = replay.rebase_time(typed, "2026-06-01 00:00:00")
    encoded = replay.encode_replay_events(rebased)
    back = parse_json_events(encoded, "value")
    text_fields = [f for f in EVENT_FIELDS if f not in ("timestamp", "num_guests", "price", "total_price")]
    got = collections.Counter(tuple(r[f] for f in text_fields) for r in back.collect())
    want = collections.Counter(tuple(r[f] for f in text_fields) for r in rebased.collect())
    assert got == want
    times = sorted(r.timestamp for r in back.collect())
    assert times == sorted(r.adjusted_timestamp for r in rebased.collect())


def test_csv_keeps_any_text(spark, scratch_dir):
    rows = _rows(2)
    files.write_events_csv(_flat(spark, rows).repartition(4), f"{scratch_dir}/csv")
    back = files.read_events_csv(spark, f"{scratch_dir}/csv").collect()
    assert collections.Counter(map(tuple, back)) == collections.Counter(rows)


def test_jsonl_keeps_any_map(spark, scratch_dir):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        details = {_text(rng, 0) : (None if rng.random() < 0.2 else _text(rng)) for _ in range(rng.randint(0, 5))}
        rows.append((f"u{i}", _text(rng), _text(rng), _text(rng), details))
    df = spark.createDataFrame(rows, NESTED_EVENT_SCHEMA)
    files.write_events_jsonl(df, f"{scratch_dir}/jsonl")
    back = files.read_events_jsonl(spark, f"{scratch_dir}/jsonl").collect()
    key = lambda r: (r[0], r[1], r[2], r[3], tuple(sorted((r[4] or {}).items())))
    assert collections.Counter(map(key, back)) == collections.Counter(map(key, rows))
