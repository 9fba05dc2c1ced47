"""Export files: CSV and JSON Lines written and read back unchanged."""

import collections

from roomflow.operators import details
from roomflow.schema import EVENT_FIELDS, NESTED_EVENT_SCHEMA
from roomflow.sources import files

# Made-up cells that stress the CSV dialect.
ODD_CELLS = ["", "  spaced  ", 'say "hi", ok', "line\nbreak", "Zürich", "NA", "null", "x" * 5000, "#hash", "back\\slash"]


def test_csv_roundtrip_keeps_cells(spark, scratch_dir):
    rows = []
    for i, cell in enumerate(ODD_CELLS):
        values = [f"u{i}", "s", "2026-03-02T00:00:00", "page_view"] + [cell] * (len(EVENT_FIELDS) - 4)
        rows.append(tuple(values))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in EVENT_FIELDS)).repartition(3)
    files.write_events_csv(df, f"{scratch_dir}/csv")
    back = files.read_events_csv(spark, f"{scratch_dir}/csv")
    assert back.columns == list(EVENT_FIELDS)
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(rows)


def test_jsonl_roundtrip_keeps_null_map_values(spark, scratch_dir):
    rows = [
        ("u1", "s1", "2026-03-02T00:00:00", "add_to_cart", {"location": None, "price": "80", "hotel_id": "H"}),
        ("u2", "s2", "2026-03-02T00:00:01", "page_view", {"page_url": 'https://x.example/"q"'}),
        ("u2", "s2", "2026-03-02T00:00:01", "page_view", {"page_url": 'https://x.example/"q"'}),
        ("u3", "s3", "junk", "search_hotels", {}),
    ]
    df = spark.createDataFrame(rows, NESTED_EVENT_SCHEMA)
    files.write_events_jsonl(df, f"{scratch_dir}/jsonl")
    lines = files.read_lines(spark, f"{scratch_dir}/jsonl").collect()
    assert len(lines) == 4 and any('"location":null' in r.line for r in lines)
    back = files.read_events_jsonl(spark, f"{scratch_dir}/jsonl").collect()
    key = lambda r: (r[0], r[1], r[2], r[3], tuple(sorted((r[4] or {}).items())))
    assert collections.Counter(map(key, back)) == collections.Counter(map(key, rows))


def test_detail_keys_and_flatten(spark):
    rows = [
        ("u1", "s1", "t", "a", {"b": None, "a": "1"}),
        ("u1", "s1", "t", "b", {"C": "x"}),
    ]
    df = spark.createDataFrame(rows, NESTED_EVENT_SCHEMA)
    assert [tuple(r) for r in details.detail_keys(df).collect()] == [(1, "C"), (2, "a"), (3, "b")]
    flat = details.flatten_details(df)
    assert flat.columns[4:] == ["C", "a", "b"]
    assert [tuple(r)[4:] for r in flat.collect()] == [(None, "1", None), ("x", None, None)]
