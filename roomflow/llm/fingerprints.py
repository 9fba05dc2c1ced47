"""Fingerprints texts by one-permutation MinHash, with SQL functions alone.

Every n-gram is hashed once. The top bits of the hash choose a bin, and the
lowest hash of each bin stays. An empty bin borrows from the filled bin that
comes first in an order of its own, so equal bins of two texts borrow alike.
Of each bin the low-order bits are kept; the likeness of two fingerprints is
corrected for bins that agree in them by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.llm.words import NO_ID, read_table

#: Words of an n-gram.
WORDS = 5
#: Bins are chosen by so many bits of a hash; so many bits of each bin are kept.
BIN_BITS, KEPT_BITS = 7, 8
BINS, REST = 1 << BIN_BITS, 64 - BIN_BITS
#: Rows of a span, whose texts are brought together to find each text's successor.
SPAN_ROWS = 4096
#: Spans double in number as the rows do, up to this; beyond it they grow.
MOST_SPANS = 1 << 14


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def gram_hashes(text: Column) -> Column:
    """Hashes of the word n-grams of a text; of all words together if there are fewer."""

    def grams(words: Column) -> Column:
        whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        many = lambda hashes: F.transform(F.slice(hashes, 1, F.size(hashes) - (WORDS - 1)), lambda x, i: F.xxhash64(x, *(F.get(hashes, i + j) for j in range(1, WORDS))))
        return F.when(F.size(words) < WORDS, whole).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), many))

    return let(F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), ""), grams)


def fingerprint(text: Column) -> Column:
    """The kept bits of each bin as an array of numbers; an empty array for null and for texts without words."""
    bin_of = lambda x: F.shiftright(x, REST)
    # The highest hash of each bin stands for an empty one, so that every bin has a first element once sorted.
    highest = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), REST).bitwiseOR(F.lit((1 << REST) - 1)))
    empty = lambda x: x.bitwiseAND(F.lit((1 << REST) - 1)) == (1 << REST) - 1
    kept = lambda x: x.bitwiseAND((1 << KEPT_BITS) - 1)

    def bins(sorted_hashes: Column) -> Column:
        return F.filter(sorted_hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(sorted_hashes, i - 1))))

    def filled(lowest: Column) -> Column:
        borrow = lambda own, full: kept(F.array_min(F.transform(full, lambda y: F.shiftleft(F.shiftrightunsigned(F.xxhash64(bin_of(own), bin_of(y)), KEPT_BITS + 1), KEPT_BITS).bitwiseOR(kept(y)))))
        return let(F.filter(lowest, lambda x: ~empty(x)), lambda full: F.transform(lowest, lambda x: F.when(empty(x), borrow(x, full)).otherwise(kept(x)).cast("smallint")))

    def of(hashes: Column) -> Column:
        return F.when(F.size(hashes) == 0, F.array().cast("array<smallint>")).otherwise(let(let(F.sort_array(F.concat(hashes, highest)), bins), filled))

    return let(gram_hashes(F.coalesce(text, F.lit(""))), of)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprinted texts; 1 for two texts without words, 0 for one."""
    chance = 2.0**-KEPT_BITS
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))


def printed(marks: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x.cast("int")), 2, "0")), "")


def span_of(texts: DataFrame) -> Column:
    """The number of a row's span: stretches of ids with about equally many rows, however the ids are spread.

    The bounds are approximate quantiles of all ids, found in a pass over the ids alone.
    """
    halvings = min(MOST_SPANS, 1 + texts.count() // SPAN_ROWS).bit_length() - 1
    if not halvings:
        return F.lit(0)
    spans = 1 << halvings
    shares = ",".join(f"{k / spans}D" for k in range(1, spans))
    bounds = texts.agg(F.expr(f"percentile_approx(id, array({shares}), {20 * spans})")).first()[0]
    bounds = F.expr(f"array({','.join(f'{b}L' for b in bounds)})")
    # Bounds up to the id are counted by halving.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(halvings))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(F.get(bounds, below + step - 1) <= F.col("id"), below + step).otherwise(below))


def with_successors(texts: DataFrame) -> DataFrame:
    """Add next_text and next_marks, those of the row with the next id; after the last comes the first.

    Ids are whole numbers and not null; rows with the same id follow each other by a
    hash of their texts. A single row is its own successor. The first rows of each span
    of ids are also put at the end of the span before, so that each span finds its
    successors alone.
    """
    texts = texts.select("id", "text", span_of(texts).alias("span"))
    spans = texts.groupBy("span").agg(F.min("id").alias("id"))
    order = Window.orderBy("span")  # one row for each span
    ends = spans.select("id", F.coalesce(F.lag("span").over(order), F.max("span").over(Window.partitionBy())).alias("end_of"))
    copies = texts.join(F.broadcast(ends), "id").select("id", "text", F.col("end_of").alias("span"), F.lit(1).alias("copy"))
    both = texts.withColumn("copy", F.lit(0)).union(copies)
    marked = both.withColumn("marks", fingerprint(F.col("text")))
    following = Window.partitionBy("span").orderBy("copy", "id", F.xxhash64("text"))
    return marked.withColumns({"next_text": F.lead("text").over(following), "next_marks": F.lead("marks").over(following)}).where("copy = 0")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of the same document with its last quarter taken from the next one.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next. A null text counts as empty, a null id comes before all others, each
    of several equal rows has a row of its own, and an empty table gives no rows. Other
    columns are not read.
    """
    texts = read_table(spark, base, "documents").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = with_successors(texts).select("id", size.cast("long").alias("n_chars"), "marks", "next_marks", edited.alias("edited"))
    rows = rows.select("id", "n_chars", "marks", "next_marks", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_marks"))
    # A generator keeps the fingerprint of the edited text from being computed again for each use below.
    rows = rows.select("id", "n_chars", "edited_sha256", F.inline(F.array(F.struct("marks", "next_marks", "edited_marks"))))
    return rows.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", printed(F.col("marks")).alias("fingerprint"), printed(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
