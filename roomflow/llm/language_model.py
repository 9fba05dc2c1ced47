"""Scores texts with a hierarchical Pitman-Yor language model of the corpus.

The model is a hierarchy of Chinese restaurants. Customers are the tokens of
the training texts, dishes are the words. Each token sits in the restaurant of
its context, the word before it; every first customer of a table there is a
customer of the one parent restaurant, which all contexts share. The parent's own
base gives each of the V known words and the unknown word the same probability.
Gibbs sampling re-seats customers, one of each dish and restaurant at a time, and
the probabilities that the samples predict are averaged.

How the work is spread: texts are read in chunks of bounded size, and words are
dealt to buckets by hash.

1. A chunk sends each of its words once to the word's bucket, which numbers the
   words, frequent ones first, and answers with the numbers and total counts.
2. A chunk sends each pair of a word and the word before it once, named by their
   numbers, to the bucket of the word; pairs of a frequent word are dealt to several
   buckets. A bucket seats the customers of its pairs.
3. Tables are added up for each word, as a dish and as a context, in its bucket,
   which answers each chunk with the totals of the chunk's words.
4. The chunk scores its texts with its pairs' seats and its words' totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.storage import stored
from roomflow.llm.words import NO_ID, mix, pack, read_table, slices, unpack, word_hashes

#: Discount and strength of the context restaurants, and of their parent.
DISCOUNT, STRENGTH = 0.8, 20.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 10.0
#: Sweeps before the first sample, samples to average, and customers of each dish re-seated in a sweep.
BURN_IN, SAMPLES, MOVES = 2, 3, 2
#: Tokens that a chunk holds before the text that passes this number.
CHUNK_TOKENS = 2_000_000
#: Text bytes for each bucket of words.
BUCKET_BYTES = 8 << 20
#: Training tokens of a word for each bucket that its pairs are dealt to.
PART_TOKENS = 1_000_000
#: Text bytes that are cut into words at a time; the arrays for it take about 30 times as much.
READ_BYTES = 1 << 20

_END = np.uint64(0x5851F42D4C957F2D)
_CHUNK_SCHEMA = "chunk long, bucket int, words binary, counts binary, tokens binary, lengths binary, ids binary, train binary"


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes with an end after each text, and tokens per text."""
    words, per_text = word_hashes(batch.column("text"))
    return np.insert(words, np.cumsum(per_text), _END), per_text + 1


def _columns(rows: list[tuple], schema: str) -> dict[str, pa.Array]:
    """The columns of rows whose binary fields are packed arrays."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    return {name: pa.array([row[i] for row in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)}


def _joined(rows: list[dict], column: str, kind: type) -> np.ndarray:
    """The packed arrays of a column one after another."""
    return np.concatenate([np.zeros(0, kind), *(unpack(r.pop(column), kind) for r in rows)])


def _chunk_rows(chunk: int, parts: list, buckets: int) -> pa.RecordBatch:
    """One row for each bucket with the chunk's words, and one row (bucket -1) with its texts."""
    ids, train, tokens, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
    parts.clear()
    words, word_of = np.unique(tokens, return_inverse=True)
    del tokens
    counts = np.bincount(word_of[np.repeat(train, lengths)], minlength=len(words)).astype(np.uint32)
    bucket = (mix(words) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words), dtype=np.uint32)
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(chunk, -1, None, None, pack(rank[word_of]), pack(lengths), pack(ids), pack(train))]
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[b] : cuts[b + 1]]
        rows.append((chunk, b, pack(words[own]), pack(counts[own]), None, None, None, None))
    return pa.RecordBatch.from_pydict(_columns(rows, _CHUNK_SCHEMA))


def _chunks(buckets: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for whole in batches:
            for batch in slices(whole, most=READ_BYTES):
                tokens, lengths = _tokens(batch)
                parts.append((batch.column("id").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False), tokens, lengths))
                held += len(tokens)
                if held >= CHUNK_TOKENS:
                    yield _chunk_rows(chunk, parts, buckets)
                    chunk, parts, held = chunk + 1, [], 0
        if parts:
            yield _chunk_rows(chunk, parts, buckets)

    return read


_NUMBER_SCHEMA = "chunk long, bucket int, names binary, known binary, sums array<double>"


def _numbered(buckets: int):
    """Name the words of a bucket by numbers that leave the bucket as remainder, and count them in all training texts."""

    def number(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        bucket, words = rows[0]["bucket"], [unpack(r["words"], np.uint64) for r in rows]
        _, word_of = np.unique(np.concatenate(words), return_inverse=True)
        known = np.bincount(word_of, weights=_joined(rows, "counts", np.uint32)).astype(np.int64)
        names = np.empty(len(known), np.int64)
        names[np.argsort(-known, kind="stable")] = np.arange(len(known)) * buckets + bucket
        out, ends = [], np.cumsum([len(w) for w in words])
        for row, of_row in zip(rows, np.split(word_of, ends[:-1]), strict=True):
            out.append((row["chunk"], bucket, pack(names[of_row]), pack(known[of_row]), None if out else [known.sum(), (known > 0).sum()]))
        return pa.table(_columns(out, _NUMBER_SCHEMA))

    return number


def _parts(known: np.ndarray, buckets: int) -> np.ndarray:
    """How many buckets share the pairs of each word."""
    return np.minimum(1 + known // PART_TOKENS, buckets)


def _pairs(tokens: np.ndarray, names: np.ndarray, known: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a chunk in order of their buckets: word, context and bucket of each, and the pair of each token.

    The first token of a text has the end as context, as if it followed another text.
    """
    pair_of = tokens.astype(np.int64)
    pair_of *= len(names)
    pair_of += np.roll(tokens, 1)
    pairs, pair_of = np.unique(pair_of, return_inverse=True)
    word, context = np.divmod(pairs, len(names))
    part = mix(names.astype(np.uint64))[context] % _parts(known, buckets).astype(np.uint64)[word]
    bucket = (names[word] + part.astype(np.int64)) % buckets
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(pairs), np.uint32)
    rank[order] = np.arange(len(pairs), dtype=np.uint32)
    return word[order], context[order], bucket[order], rank[pair_of]


_PAIR_SCHEMA = "chunk long, bucket int, words binary, sizes binary, parts binary, contexts binary, counts binary"


def _paired(buckets: int):
    """One row for each bucket with a chunk's pairs and how often training texts of the chunk have them."""

    def pair(rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: r["bucket"])
        texts, answers = rows[0], rows[1:]
        names, known = _joined(answers, "names", np.int64), _joined(answers, "known", np.int64)
        word, context, bucket, pair_of = _pairs(unpack(texts["tokens"], np.uint32), names, known, buckets)
        train = np.repeat(unpack(texts["train"], np.bool_), unpack(texts["lengths"], np.int64))
        counts = np.bincount(pair_of[train], minlength=len(word)).astype(np.uint32)
        parts = _parts(known, buckets).astype(np.uint32)
        cuts, out = np.searchsorted(bucket, np.arange(buckets + 1)), []
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[b], cuts[b + 1])
            starts = np.flatnonzero(np.diff(word[own], prepend=-1))
            words, sizes = word[own][starts], np.diff(starts, append=cuts[b + 1] - cuts[b]).astype(np.uint32)
            out.append((texts["chunk"], b, pack(names[words]), pack(sizes), pack(parts[words]), pack(names[context[own]]), pack(counts[own])))
        return pa.table(_columns(out, _PAIR_SCHEMA))

    return pair


def seat(counts: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A first seating: the dish of each table, and its customers.

    `new` is the weight of opening a table for the dish: the parent's probability
    times strength and discounted tables. The number of tables is drawn near its
    expectation; all but one table of a dish start with one customer.
    """
    extra = np.minimum(rng.poisson(new * np.log1p((counts - 1) / (new + 1 - discount))), counts - 1)
    dish = np.repeat(np.arange(len(counts)), extra + 1)
    sizes = np.ones(len(dish), np.int64)
    sizes[np.cumsum(extra + 1) - 1] = counts - extra
    return dish, sizes


def reseat(dish: np.ndarray, sizes: np.ndarray, counts: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """One Gibbs step: of every dish one customer, chosen evenly, leaves and is seated anew.

    The customer joins a table in proportion to its customers less the discount,
    or opens one in proportion to `new`. Dishes with one customer keep their table.
    """
    many = np.flatnonzero(counts > 1)
    if not len(many):
        return dish, sizes
    sizes, ends = sizes.copy(), np.cumsum(counts)
    tables = np.bincount(dish, minlength=len(counts))
    at = np.cumsum(sizes)
    left = np.searchsorted(at, ends[many] - counts[many] + rng.integers(0, counts[many]), side="right")
    sizes[left] -= 1
    tables[many] -= sizes[left] == 0
    rest = counts[many] - 1
    opens = rng.random(len(many)) * (rest - discount * tables[many] + new[many]) < new[many]
    seated, waiting = left.copy(), np.flatnonzero(~opens)
    at = np.cumsum(sizes)
    first = at[np.cumsum(np.bincount(dish, minlength=len(counts)))[many] - 1] - rest
    while len(waiting):
        table = np.searchsorted(at, first[waiting] + rng.integers(0, rest[waiting]), side="right")
        joins = rng.random(len(waiting)) * sizes[table] < sizes[table] - discount
        seated[waiting[joins]] = table[joins]
        waiting = waiting[~joins]
    sizes[seated[~opens]] += 1
    keep = sizes > 0
    dish, sizes = np.concatenate([dish[keep], many[opens]]), np.concatenate([sizes[keep], np.ones(opens.sum(), np.int64)])
    order = np.argsort(dish, kind="stable")
    return dish[order], sizes[order]


def kinds_everywhere(kinds: np.ndarray, numbers: np.ndarray, n_numbers: float, buckets: int) -> np.ndarray:
    """How many kinds of words follow each context, estimated from the kinds in one of the buckets.

    Contexts are numbered by frequency. Those of similar frequency tell how many kinds
    to expect, and a context's own kinds how far it differs from them.
    """
    level = np.log2(numbers + 1).astype(np.int64)
    size = 2.0 ** np.arange(level.max(initial=0) + 1)
    usual = (np.bincount(level, weights=kinds, minlength=len(size)) / np.clip(n_numbers - size + 1, 1, size))[level]
    return kinds + (buckets - 1) * usual * (1 + kinds) / (1 + usual)


def sample(word_of: np.ndarray, contexts: np.ndarray, counts: np.ndarray, n_words: int, n_contexts: int, buckets: int, seed: int, kinds: np.ndarray | None = None, parts: np.ndarray | int = 1) -> dict[str, np.ndarray]:
    """Seat a bucket's customers and return what predictions need.

    `kinds` has the kinds of words that follow each context in all buckets, and `parts`
    the buckets that share each word; such a word's share of the parent is returned.

    A prediction is linear in a word's own seats, so their mean is enough; the
    parent's seats and all totals are multiplied with each other, so they are
    returned for each sample.

    Words are spread over buckets by hash, so tables in all buckets are estimated
    from the distinct words here; the predictions themselves use the true totals.
    """
    rng = np.random.default_rng(seed)
    if kinds is None:
        kinds = np.bincount(contexts, minlength=n_contexts) * buckets
    weight = STRENGTH + DISCOUNT * kinds[contexts]
    customers, words = max(1, len(counts) * buckets), n_words * buckets + 1
    parent = np.bincount(word_of, minlength=n_words).astype(float) * parts
    base = (PARENT_STRENGTH + PARENT_DISCOUNT * words) / words
    own, samples = np.zeros(len(counts)), {"tables": [], "parent": [], "parent_tables": []}
    dish = above = None
    for sweep in range(BURN_IN + SAMPLES):
        new = weight * ((parent + base) / (PARENT_STRENGTH + customers))[word_of]
        if dish is None:
            dish, sizes = seat(counts, new, DISCOUNT, rng)
        for _ in range(MOVES):
            dish, sizes = reseat(dish, sizes, counts, new, DISCOUNT, rng)
        tables = np.bincount(dish, minlength=len(counts))
        sent = np.bincount(word_of, weights=tables, minlength=n_words).astype(np.int64) * parts
        opened = np.full(n_words, base)
        above, sizes_above = seat(sent, opened, PARENT_DISCOUNT, rng)
        for _ in range(MOVES):
            above, sizes_above = reseat(above, sizes_above, sent, opened, PARENT_DISCOUNT, rng)
        tables_above = np.bincount(above, minlength=n_words)
        parent = sent - PARENT_DISCOUNT * tables_above
        if sweep >= BURN_IN:
            own += (counts - DISCOUNT * tables) / SAMPLES
            samples["tables"].append(np.bincount(contexts, weights=tables, minlength=n_contexts))
            samples["parent"].append(parent / parts)
            samples["parent_tables"].append((tables_above / parts).sum())
    return {"own": own} | {name: np.array(values) for name, values in samples.items()}


def predicted(own: np.ndarray, parent: np.ndarray, word_of: np.ndarray, contexts: np.ndarray, totals: dict[str, np.ndarray]) -> np.ndarray:
    """The probability of each word in its context, averaged over the samples.

    `own` has a number for each pair of word and context, `parent` a row for each
    sample and a column for each word. `totals` are those of the whole corpus.
    """
    outcomes = totals["known_words"] + 1
    from_parent = np.zeros(len(own))
    for of_words, tables, tables_above in zip(parent, totals["tables"], totals["parent_tables"], strict=True):
        above = (of_words + (PARENT_STRENGTH + PARENT_DISCOUNT * tables_above) / outcomes) / (PARENT_STRENGTH + tables.sum())
        from_parent += (STRENGTH + DISCOUNT * tables)[contexts] * above[word_of]
    return (own + from_parent / len(parent)) / (STRENGTH + totals["customers"][contexts])


_SEAT_SCHEMA = "chunk long, bucket int, own binary, names binary, totals binary, sums array<double>"


def _seated(buckets: int, known_words: int):
    """Seat the customers of a bucket's pairs.

    Returns a row for each chunk with its pairs' own seats, and rows without a chunk with
    the tables of each context and the parent's seats of each word, for the buckets of these.
    """

    def seats(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        bucket = rows[0]["bucket"]
        words, word_of = np.unique(_joined(rows, "words", np.int64), return_inverse=True)
        parts = np.ones(len(words), np.int64)
        parts[word_of] = _joined(rows, "parts", np.uint32)
        contexts = [unpack(r.pop("contexts"), np.int64) for r in rows]
        ends = np.cumsum([len(c) for c in contexts])
        contexts, pair = np.unique(np.concatenate(contexts), return_inverse=True)
        pair += np.repeat(word_of, _joined(rows, "sizes", np.uint32)) * len(contexts)
        pairs, pair_of = np.unique(pair, return_inverse=True)
        del pair
        counts = np.bincount(pair_of, weights=_joined(rows, "counts", np.uint32)).astype(np.int64)
        seen = np.flatnonzero(counts)
        owner, context = np.divmod(pairs[seen], len(contexts))
        trained, number = np.unique(owner, return_inverse=True)
        kinds = kinds_everywhere(np.bincount(context, minlength=len(contexts)), contexts // buckets, known_words / buckets, buckets)
        s = sample(number, context, counts[seen], len(trained), len(contexts), buckets, bucket, kinds, parts[trained])
        own = np.zeros(len(pairs), np.float32)
        own[seen] = s["own"]
        out = [(r["chunk"], bucket, pack(own[of_row]), None, None, None) for r, of_row in zip(rows, np.split(pair_of, ends[:-1]), strict=True)]
        names = np.union1d(contexts, words[trained])
        totals = np.zeros((2 * SAMPLES, len(names)), np.float32)
        totals[:SAMPLES, np.searchsorted(names, contexts)] = s["tables"]
        totals[SAMPLES:, np.searchsorted(names, words[trained])] = s["parent"]
        names, totals = names[totals.any(axis=0)], totals[:, totals.any(axis=0)]
        order = np.argsort(names % buckets, kind="stable")
        cuts = np.searchsorted((names % buckets)[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            some = order[cuts[b] : cuts[b + 1]]
            out.append((None, b, None, pack(names[some]), pack(totals[:, some].ravel()), None))
        out[0] = (*out[0][:-1], [*s["tables"].sum(axis=1), *s["parent_tables"]])
        return pa.table(_columns(out, _SEAT_SCHEMA))

    return seats


_TOTAL_SCHEMA = "chunk long, bucket int, names binary, known binary, totals binary"


def _totalled(buckets: int):
    """Add up the totals of a bucket's words and give each chunk those of its words."""

    def total(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        chunks, given = [r for r in rows if r["chunk"] is not None], [r for r in rows if r["chunk"] is None]
        wanted = [unpack(r["names"], np.int64) // buckets for r in chunks]
        size = 1 + max(w.max() for w in wanted)
        totals = np.zeros((2 * SAMPLES, size))
        for r in given:
            # A row has each name once.
            totals[:, unpack(r["names"], np.int64) // buckets] += unpack(r["totals"], np.float32).reshape(2 * SAMPLES, -1)
        out = [(r["chunk"], r["bucket"], r["names"], r["known"], pack(totals[:, w].astype(np.float32).ravel())) for r, w in zip(chunks, wanted, strict=True)]
        return pa.table(_columns(out, _TOTAL_SCHEMA))

    return total


def _scores(buckets: int, n: int, known_words: int, all_tables: np.ndarray, parent_tables: np.ndarray):
    def score(rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: r["bucket"])
        texts, seats, answers = rows[0], [r for r in rows if r["own"] is not None], [r for r in rows if r["names"] is not None]
        totals = np.concatenate([unpack(r.pop("totals"), np.float32).reshape(2 * SAMPLES, -1) for r in answers], axis=1).astype(float)
        names, known = _joined(answers, "names", np.int64), _joined(answers, "known", np.int64)
        tokens = unpack(texts["tokens"], np.uint32)
        word, context, _, pair_of = _pairs(tokens, names, known, buckets)
        # A word is followed by a token whenever it occurs, so a context has as many customers. The last column stands for all other contexts.
        tables = np.column_stack([totals[:SAMPLES], all_tables - totals[:SAMPLES].sum(axis=1)])
        chance = predicted(_joined(seats, "own", np.float32), totals[SAMPLES:], word, context, {"customers": known, "tables": tables, "parent_tables": parent_tables, "known_words": known_words})
        ids, train, lengths = unpack(texts["ids"], np.int64), unpack(texts["train"], np.bool_), unpack(texts["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        per_text = lambda values, at: np.add.reduceat(values[at], starts)
        return pa.table({
            "id": ids, "held_out": ~train, "n_tokens": lengths, "n_known": per_text((known > 0).astype(np.int64), tokens),
            "train_tokens": np.full(len(ids), n), "base_score": per_text(np.log10((known + 1) / (n + known_words + 1)), tokens), "score": per_text(np.log10(chance), pair_of),
        })

    return score


def _sums(rows: DataFrame, n: int) -> list[float]:
    """The sums of the first `n` places of the column `sums`."""
    return [x or 0 for x in rows.agg(*(F.sum(F.col("sums")[i]) for i in range(n))).first()]


def score_texts(texts: DataFrame, id_column: str, text_column: str, train: F.Column) -> DataFrame:
    """Score every text with a model learnt from the texts for which `train` holds.

    Returns, for each row: the id column, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10 with add-one
    word frequencies) and score (log10 with the Pitman-Yor model). A null text counts
    as empty and has the end token alone; repeated rows are scored each; without
    training texts all tokens are unknown. Ids are whole numbers or null. Other columns
    are not read, whatever their names.
    """
    rows = texts.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    chunks = stored(rows.mapInArrow(_chunks(buckets), _CHUNK_SCHEMA), "corpus-words")
    in_chunks = chunks.where("bucket < 0").drop("words", "counts")
    numbers = stored(chunks.where("bucket >= 0").select("chunk", "bucket", "words", "counts").groupBy("bucket").applyInArrow(_numbered(buckets), _NUMBER_SCHEMA), "word-numbers")
    n, known_words = map(int, _sums(numbers, 2))
    names = numbers.drop("sums")
    pairs = in_chunks.drop("ids").unionByName(names, allowMissingColumns=True).groupBy("chunk").applyInArrow(_paired(buckets), _PAIR_SCHEMA)
    seats = stored(pairs.groupBy("bucket").applyInArrow(_seated(buckets, known_words), _SEAT_SCHEMA), "word-seating")
    sums = np.array(_sums(seats, 2 * SAMPLES))
    given = seats.where("chunk is null").select("chunk", "bucket", "names", "totals")
    totals = names.unionByName(given, allowMissingColumns=True).groupBy("bucket").applyInArrow(_totalled(buckets), _TOTAL_SCHEMA)
    own = seats.where("chunk is not null").select("chunk", "bucket", "own")
    both = in_chunks.unionByName(own, allowMissingColumns=True).unionByName(totals, allowMissingColumns=True)
    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = both.groupBy("chunk").applyInArrow(_scores(buckets, n, known_words, sums[:SAMPLES], sums[SAMPLES:]), schema)
    return scored.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document; a seventh of them, chosen by id, is held out of training."""
    documents = read_table(spark, base, "documents")
    return score_texts(documents, "doc_id", "text", F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
