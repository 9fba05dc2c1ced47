"""Scores texts for toxicity with a weighted grammar of clauses.

Words become symbols: insult, threat, target, negation, report (he said), end of
clause. Insults are stems learnt from labelled texts, each with the log-odds of
the label. Finite-state patterns over the symbols of a clause then tell plain
insults from aimed, denied and reported ones and find threats against someone.
What the clauses of a text weigh is turned into a probability by a logistic
model of the same labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.words import located_words, mix, pack, read_table, slices, unpack, word_hashes

#: Labelled texts that the stems and the model are learnt from, at most; chosen by a hash of the id.
MOST_LABELLED = 12_000
#: Bytes of a word's start that may be a stem, besides the whole word.
STEM_BYTES = (4, 5, 6, 7, 8, 10)
#: Toxic texts that a stem must occur in, and the least log-odds of one that counts.
LEAST_TEXTS, LEAST_ODDS = 3, 1.2
#: Text bytes whose stems are held at a time; the arrays for it take about 60 times as much.
READ_BYTES = 1 << 20

#: Words of English, German, French and Spanish for each symbol.
THREATS = "kill hurt beat destroy shoot stab burn töten umbringen schlagen tuer frapper brûler matar golpear quemar"
TARGETS = "you your he she they him her them du dich ihr euch tu toi vous te tú usted ustedes"
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais ne nunca"
REPORTS = "said says wrote writes called quoted claimed sagte schrieb nannte dit écrit dijo escribió"
_SYMBOLS = {b"K": THREATS, b"Y": TARGETS, b"N": NEGATIONS, b"R": REPORTS}

_clauses = re.compile(rb"[^|]*[IK][^|]*\|?").finditer
_denied = re.compile(rb"N[^|]{0,3}[IK]").search
_reported = re.compile(rb"R[^|]*[IK]").search
_aimed = re.compile(rb"Y[^|]*I|I[^|]*Y").search
_threat = re.compile(rb"K[^|]{0,3}Y|Y[^|]{0,3}K").search
FEATURES = ("plain", "aimed", "denied", "reported", "threats", "strongest", "clauses", "share")


def _word_set(words: str) -> np.ndarray:
    return np.sort(word_hashes(pa.array([words]))[0])


def stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and its starts (one row a word), words per text, and which words end a clause."""
    words, per_text, places, raw = located_words(texts)
    out = np.zeros((len(words), len(STEM_BYTES) + 1), np.uint64)
    out[:, 0] = words
    if len(words):
        sizes = np.diff(places, append=len(raw))
        padded = np.append(raw, np.zeros(16, np.uint8)).astype(np.uint64)
        padded += np.uint64(32) * ((padded >= 65) & (padded <= 90)).astype(np.uint64)
        value, at = np.zeros(len(words), np.uint64), 0
        for column, size in enumerate(STEM_BYTES, 1):
            for at in range(at, size):
                value = value * np.uint64(0x100000001B3) + padded[places + at] + np.uint64(1)
            at = size
            out[:, column] = np.where(sizes > size, mix(value ^ np.uint64(size)), 0)
        ends = np.add.reduceat(np.isin(raw, np.frombuffer(b".!?;:\n", np.uint8)).astype(np.int32), places) > 0
        ends[np.cumsum(per_text)[per_text > 0] - 1] = True
    else:
        ends = np.zeros(0, bool)
    return words, out, per_text, ends


def _odds(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Log-odds of the label for texts with a stem; 0 for stems that are rare or tell little."""
    odds = np.log((toxic + 0.1) / (totals[0] + 1)) - np.log((clean + 0.5) / (totals[1] + 1))
    return np.where((toxic >= LEAST_TEXTS) & (odds >= LEAST_ODDS), odds, 0)


class Grammar:
    """Stems with the numbers of toxic and clean texts that have them."""

    def __init__(self, keys: np.ndarray, toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> None:
        self.keys, self.toxic, self.clean, self.totals = keys, toxic, clean, totals
        self.symbols = {ord(symbol): _word_set(words) for symbol, words in _SYMBOLS.items()}

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """A row of FEATURES for each text. Texts with a label were learnt from: their own share is taken out."""
        words, starts, per_text, ends = stems(texts)
        out, owner = np.zeros((len(per_text), len(FEATURES))), np.repeat(np.arange(len(per_text)), per_text)
        if not len(words):
            return out
        weights = np.zeros(len(words))
        if len(self.keys):
            for column in starts.T:
                at = np.minimum(np.searchsorted(self.keys, column), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == column)
                own = 0 if labels is None else labels[owner[hit]]
                less = 0 if labels is None else 1 - own
                weights[hit] = np.maximum(weights[hit], _odds(self.toxic[at[hit]] - own, self.clean[at[hit]] - less, self.totals))
        symbols = np.full(len(words), ord("."), np.uint8)
        for symbol, own in self.symbols.items():
            at = np.minimum(np.searchsorted(own, words), len(own) - 1)
            symbols[own[at] == words] = symbol
        symbols[weights > 0] = ord("I")
        tape = np.insert(symbols, np.flatnonzero(ends) + 1, ord("|"))
        word_at = np.cumsum(tape != ord("|")) - 1
        sums = np.concatenate([[0], np.cumsum(weights)])
        for clause in _clauses(tape.tobytes()):
            first, last = word_at[clause.start()], word_at[clause.end() - 1] + 1
            first += tape[clause.start()] == ord("|")
            found, row = clause[0], out[owner[last - 1]]
            column = 2 if _denied(found) else 3 if _reported(found) else 1 if _aimed(found) else 0
            row[column] += sums[last] - sums[first]
            row[4] += _threat(found) is not None
            row[5] = max(row[5], weights[first:last].max())
            row[6] += 1
        out[:, 7] = out[:, 6] / np.maximum(per_text, 1)
        out[:, [0, 1, 2, 3, 4, 6]] = np.log1p(out[:, [0, 1, 2, 3, 4, 6]])
        return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return w


def _distinct_stems(batch: pa.RecordBatch) -> np.ndarray:
    """Stems of every text of a batch, each once a text."""
    _, starts, per_text, _ = stems(batch.column("text"))
    owner = np.repeat(mix(np.arange(1, len(per_text) + 1, dtype=np.uint64)), per_text * starts.shape[1])
    found = starts.ravel()
    _, first = np.unique(found ^ owner, return_index=True)
    return found[first][found[first] != 0]


def _stem_counts(wanted: np.ndarray | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, most=READ_BYTES):
                found = _distinct_stems(batch)
                keys, counts = np.unique(found if wanted is None else found[np.isin(found, wanted)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([pack(keys)]), pa.array([pack(counts.astype(np.uint32))])], ["keys", "counts"])

    return count


def _gathered(texts: DataFrame, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    rows = texts.select("text").mapInArrow(_stem_counts(wanted), "keys binary, counts binary").collect()
    keys = np.concatenate([np.zeros(0, np.uint64), *(unpack(r["keys"], np.uint64) for r in rows)])
    counts = np.concatenate([np.zeros(0, np.uint32), *(unpack(r["counts"], np.uint32) for r in rows)])
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)


class ToxicityModel:
    """A grammar and the weights of its features."""

    def __init__(self, grammar: Grammar, weights: np.ndarray, both_kinds: bool) -> None:
        #: Whether there were toxic and clean texts to learn from.
        self.grammar, self.weights, self.both_kinds = grammar, weights, both_kinds

    @classmethod
    def learn(cls, texts: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> ToxicityModel:
        """Learn from labelled texts. At most MOST_LABELLED are read; null labels count for nothing.

        Without a toxic or without a clean text every text gets the share of toxic labels.
        """
        chosen = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
        chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
        known = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").persist()
        totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        totals = (totals.get(1, 0), totals.get(0, 0))
        keys, toxic = _gathered(known.where("label = 1"))
        keys, toxic = keys[toxic >= LEAST_TEXTS], toxic[toxic >= LEAST_TEXTS]
        clean = np.zeros(len(keys), np.int64)
        found, counts = _gathered(known.where("label = 0"), keys)
        clean[np.searchsorted(keys, found)] = counts
        useful = _odds(toxic, np.maximum(clean - 1, 0), totals) > 0
        grammar = Grammar(keys[useful], toxic[useful], clean[useful], totals)

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, most=READ_BYTES):
                    y = batch.column("label").to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array(list(grammar.features(batch.column("text"), y))), pa.array(y)], ["x", "y"])

        rows = known.select("text", "label").mapInArrow(measured, "x array<double>, y int").collect()
        known.unpersist()
        x = np.array([r["x"] for r in rows]).reshape(len(rows), len(FEATURES))
        return cls(grammar, fit_logistic(x, np.array([r["y"] for r in rows], float)), min(totals) > 0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        sums = self.grammar.features(texts) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score_texts(texts: DataFrame, model: ToxicityModel, text_column: str, score_column: str) -> DataFrame:
    """Add the toxicity of each text, from 0 to 1; null counts as empty.

    All columns stay; `score_column` must be a new name.
    """
    if score_column in texts.columns:
        raise ValueError(f"the texts already have a column {score_column}")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_column, READ_BYTES):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(text_column)))], [*batch.schema.names, score_column])

    return texts.mapInArrow(score, texts.withColumn(score_column, F.lit(0.0)).schema)


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, is held out of learning."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~_held_out(F.col("doc_id")))
    model = ToxicityModel.learn(documents, labels, "doc_id", "text", "toxic")
    scored = score_texts(documents, model, "text", "score")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
