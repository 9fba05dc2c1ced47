"""Formats conversations for training, whatever layout their records have.

Datasets store conversations as prompts with responses, as instructions with inputs
and outputs, as lists of messages, or as one message a row. The names of all nested
fields of a record, hashed, are the fingerprint of its layout, and the fingerprint
selects the mapping that turns the record into turns. Each turn is then written between
control strings. Texts that hold such strings are escaped, so that formatted turns can
be read back exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


def _pair(asked: str, answered: str) -> str:
    return _turn("'user'", asked) + ", " + _turn("'assistant'", answered)


#: The field paths of a layout and the turns in its records, as SQL; roles are system, user, assistant or as given.
LAYOUTS = {
    "role text": f"array({_turn('role', 'text')})",
    "role content": f"array({_turn('role', 'content')})",
    "messages[].role messages[].content": f"transform(messages, m -> {_turn('m.role', 'm.content')})",
    "conversations[].from conversations[].value": f"transform(conversations, m -> {_turn("coalesce(map('human', 'user', 'gpt', 'assistant')[m.`from`], m.`from`)", 'm.value')})",
    "prompt response": f"array({_pair('prompt', 'response')})",
    "prompt completion": f"array({_pair('prompt', 'completion')})",
    "system prompt response": f"array({_turn("'system'", 'system')}, {_pair('prompt', 'response')})",
    "instruction output": f"array({_pair('instruction', 'output')})",
    "instruction input output": f"array({_pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", 'output')})",
}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The names of all fields nested in a type, such as messages[].role."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of the field paths of a record; their order makes no difference."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths.split()): turns for paths, turns in LAYOUTS.items()}


def _all_fields() -> T.StructType:
    """A record type with every field of every layout."""
    fields: dict[str, T.DataType] = {}
    for path in " ".join(LAYOUTS).split():
        name, _, inner = path.partition("[].")
        fields.setdefault(name, T.ArrayType(T.StructType()) if inner else T.StringType())
        if inner and inner not in fields[name].elementType.names:
            fields[name].elementType.add(inner, "string")
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


FIELDS = _all_fields()


def record_fingerprint(record: str | None) -> str | None:
    """The fingerprint of a record given as JSON; null if none of its known fields holds anything."""

    def paths(value: object, path: str) -> set[str]:
        if isinstance(value, list):
            return {p for item in value for p in paths(item, f"{path}[]")}
        if isinstance(value, dict):
            return {p for name, item in value.items() for p in paths(item, f"{path}.{name}")}
        return {path}

    found = {p for name, value in json.loads(record or "{}").items() if name in FIELDS.names for p in paths(value, name)}
    return fingerprint(found) if found else None


def _exploded(records: DataFrame, turns: Column) -> DataFrame:
    """One row for each turn of records (_id, _turn, ...)."""
    listed = records.select("_id", "_turn", F.posexplode(turns.cast("array<struct<role:string,text:string>>")).alias("part", "said"))
    filled = [F.coalesce(f"said.{name}", F.lit("")).alias(name) for name in ("role", "text")]
    return listed.select(F.col("_id").alias("id"), F.col("_turn").alias("turn"), "part", *filled)


def canonical_turns(records: DataFrame, id_column: str, fields: list[str], order_column: str | None = None) -> DataFrame:
    """Turns (id, turn, part, role, text) of records whose columns `fields` have one of the known layouts.

    Records with the same id, such as messages stored one a row, form one conversation
    in order of `order_column`, null first; part is the place within the record. Null
    roles and texts become empty. Repeated rows are turns of their own, a record whose
    list is null or empty has none, and an empty table gives an empty table. Other
    columns are not read. A layout without a mapping is an error.
    """
    layout = records.select(fields).schema
    mapping = MAPPINGS.get(fingerprint(field_paths(layout)))
    if not mapping:
        raise ValueError(f"no mapping for records with the fields {', '.join(field_paths(layout))}")
    order = F.col(order_column).cast("long") if order_column else F.lit(0)
    return _exploded(records.select(F.col(id_column).alias("_id"), order.alias("_turn"), *fields), F.expr(mapping))


def json_turns(records: DataFrame, id_column: str, json_column: str) -> DataFrame:
    """As `canonical_turns`, for records as JSON text, each of which may have another layout.

    Fields that no layout has are ignored. Null records, and those with no field or only
    empty lists, have no turns; a record without a mapping or that is no JSON is an error.
    """

    @F.pandas_udf("string")
    def layout(texts: pd.Series) -> pd.Series:
        return texts.map(record_fingerprint)

    source = F.col(json_column)
    parsed = records.select(F.col(id_column).alias("_id"), F.lit(0).alias("_turn"), layout(source).alias("_layout"), F.from_json(source, FIELDS).alias("_record"))
    turns = F.when(F.col("_layout").isNull(), F.lit(None))
    for mark, mapping in MAPPINGS.items():
        turns = turns.when(F.col("_layout") == mark, F.expr(mapping))
    unknown = F.raise_error(F.concat(F.lit("no mapping for the layout of record "), F.col("_id").cast("string")))
    return _exploded(parsed.select("_id", "_turn", "_layout", "_record.*"), turns.otherwise(unknown))


def formatted(turns: DataFrame) -> DataFrame:
    """Each turn as it stands in the training text: id, turn, part, piece, and the span of the piece that counts for the loss.

    A conversation's text is its pieces in order of turn, part and piece. loss_start and
    loss_length are code points of what an assistant said, null for other roles. A piece
    is <|role|>text<|end|> and a line end; within, each <| gets a backslash between its
    characters, or one more if it has some, and so does |> in roles.
    """
    role = F.regexp_replace(F.regexp_replace("role", r"<(\\*)\|", r"<$1\\|"), r"\|(\\*)>", r"|$1\\>")
    parts = turns.select("id", "turn", "part", (F.col("role") == "assistant").alias("counts"), role.alias("role"), F.regexp_replace("text", r"<(\\*)\|", r"<$1\\|").alias("text"))
    return parts.select(
        "id", "turn", "part", F.concat(F.lit("<|"), "role", F.lit("|>"), "text", F.lit("<|end|>\n")).alias("piece"),
        F.when(F.col("counts"), F.char_length("role") + 4).cast("long").alias("loss_start"), F.when(F.col("counts"), F.char_length("text")).cast("long").alias("loss_length"),
    )


_written = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.S).finditer
_open, _close = (re.compile(mark) for mark in (r"<(\\*)\\\|", r"\|(\\*)\\>"))


def turns_in(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in formatted text."""
    for turn in _written(text):
        yield _open.sub(r"<\1|", _close.sub(r"|\1>", turn[1])), _open.sub(r"<\1|", turn[2])


class _Reader:
    """Sums up one conversation while its pieces pass by."""

    def __init__(self, key: object) -> None:
        self.key, self.turns, self.chars, self.loss_chars = key, 0, 0, 0
        self.said, self.loss = sha256(), sha256()

    def read(self, piece: str, start: int | None, length: int | None) -> None:
        self.chars += len(piece)
        for role, text in turns_in(piece):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        if length:
            counted = _open.sub(r"<\1|", piece[start : start + length])
            self.loss_chars += len(counted)
            self.loss.update(counted.encode())

    def row(self) -> tuple:
        return self.key, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(pieces: DataFrame) -> DataFrame:
    """What can be read from formatted conversations, to compare with their source.

    Returns for each id n_turns, turns_sha256 (digest of role, line end, text and line end
    of all turns), loss_chars and loss_sha256 (length and digest of all text that counts
    for the loss), and formatted_chars. Pieces pass through a task in order, one at a
    time, so a conversation may be of any length.
    """
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = f"id {pieces.schema['id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def rows(readers: list[_Reader], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*[r.row() for r in readers], strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, id_type = None, None
        for batch in batches:
            id_type, done = batch.column("id").type, []
            for key, piece, start, length in zip(*(batch.column(c).to_pylist() for c in ("id", "piece", "loss_start", "loss_length")), strict=True):
                if reader is None or reader.key != key:
                    done += [reader] if reader else []
                    reader = _Reader(key)
                reader.read(piece, start, length)
            if done:
                yield rows(done, id_type)
        if reader:
            yield rows([reader], id_type)

    return pieces.repartition("id").sortWithinPartitions("id", "turn", "part", "piece").mapInArrow(read, schema)
