"""One-permutation MinHash fingerprints of texts.

The shingles of a text (runs of five words) are hashed once each. The top bits
of a hash choose one of BINS bins, and each bin keeps its lowest hash. A bin
that got none borrows from a filled one: of the filled bins it takes the one
that a hash of both bin numbers ranks first. For an empty bin every filled bin
is equally likely, independently of other empty bins and alike in all texts,
which is what optimal densification asks for; no probing loop is needed. A
borrowed hash is mixed with the number of the bin, so that bins that borrow from
the same one still hold different bits.
A fingerprint stores the low four bits of each bin's hash, one hexadecimal
digit per bin. Two unlike bins agree in four bits with a probability of 1/16;
``likeness`` takes that out of the share of equal digits.

Only column expressions are used. Words are split at ASCII white space. A text
of one to four words has one shingle, all its words; a text without words (null
or empty) has none, and its fingerprint is all zeros.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tables import read_table

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
DIGITS = 64 // DIGIT_BITS  # stored in one long


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column) -> Column:
    """Hashes of the word shingles of a text, with repeats."""
    words = F.transform(F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def hashed(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - WORDS), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS))))
        short = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= WORDS, runs).otherwise(short)

    return bound(words, hashed)


def bin_of(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def lowest_hashes(hashes: Column) -> Column:
    """The lowest hash of each filled bin, in the order of the bins."""
    # In sorted order the hashes of a bin are neighbours, its lowest one first.
    firsts = lambda ordered: F.filter(ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1))))
    return bound(F.sort_array(hashes), firsts)


def fingerprint(text: Column | str) -> Column:
    """The packed fingerprint (array<bigint>) of a text column."""

    def low_bits(number: Column, filled: Column, bins: Column) -> Column:
        borrowed = F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(number, bin_of(h)), h.alias("hash"))))["hash"]
        own = F.array_position(bins, number)
        value = F.when(own > 0, F.get(filled, (own - 1).cast("int"))).when(F.size(filled) > 0, F.xxhash64(borrowed, number))
        return F.coalesce(value, F.lit(0)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))

    def packed(filled: Column, bins: Column, first: int) -> Column:
        numbers = F.lit(list(range(first, first + DIGITS))).cast("array<bigint>")
        append = lambda word, number: F.shiftleft(word, DIGIT_BITS).bitwiseOR(low_bits(number, filled, bins))
        return F.aggregate(numbers, F.lit(0).cast("long"), append)

    words = lambda filled: bound(F.transform(filled, bin_of), lambda bins: F.array(*(packed(filled, bins, i) for i in range(0, BINS, DIGITS))))
    return bound(lowest_hashes(shingle_hashes(F.coalesce(text, F.lit("")))), words)


def as_hex(fingerprint: str) -> Column:
    """A packed fingerprint as text, one hexadecimal digit for each bin."""
    return F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), DIGITS, "0")), "")


def likeness(one: str, other: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two packed fingerprints."""
    ones = 0x1111111111111111

    def unlike(i: int) -> Column:
        bits = F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))
        for shift in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(ones)))

    equal = 1 - sum((unlike(i) for i in range(BINS // DIGITS)), F.lit(0)) / BINS
    by_chance = 1 / (1 << DIGIT_BITS)
    return F.greatest(F.lit(0.0), (equal - by_chance) / (1 - by_chance))


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    table = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))] or [0]

    def step(found: Column, width: Column) -> Column:
        return F.when(F.get(table, found + width - 1) <= value, found + width).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), step)


def with_next(table: DataFrame, key: str, columns: list[str], derived: dict[str, Column]) -> DataFrame:
    """Add columns ``derived``, and ``next_<column>`` of them and of ``columns`` from
    the row that follows in ascending ``key`` (a long).

    The last row is followed by the first; null keys come first, and rows with
    equal keys follow one another in the order of ``columns``. Rows are dealt
    into key ranges of about equal size, each sorted for itself, and the first
    row of each range is also given to the range before it.
    """
    spark = table.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(key, F.lit(-(1 << 63)))
    shares = F.lit([i / parts for i in range(1, parts)])
    bounds = table.agg(F.percentile_approx(key, shares, 10 * parts)).first()[0] or []
    ranged = table.withColumns({"_order": order, "_range": range_of(order, sorted(set(bounds)))})
    firsts = ranged.groupBy("_range").agg(F.min("_order").alias("_order"))
    over = Window.orderBy("_range")  # one row for each range
    before = F.coalesce(F.lag("_range").over(over), F.max("_range").over(over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = F.broadcast(firsts.withColumn("_before", before))
    heads = ranged.join(firsts, ["_range", "_order"])
    first = Window.partitionBy("_range").orderBy(*columns)
    heads = heads.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
    heads = heads.withColumn("_range", F.col("_before")).drop("_n", "_before").withColumn("_head", F.lit(1))
    both = ranged.withColumn("_head", F.lit(0)).unionByName(heads).withColumns(derived)
    following = Window.partitionBy("_range").orderBy("_head", "_order", *columns)
    found = both.withColumns({f"next_{c}": F.lead(c).over(following) for c in [*columns, *derived]})
    return found.filter("_head = 0").drop("_head", "_order", "_range")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy has its last quarter (code points, rounded down) replaced
    by the start of the next document in doc_id order. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness of
    the two) and near_next (likeness to the next document). A null text counts
    as empty.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(documents, "doc_id", ["text"], {"packed": fingerprint("text")})
    chars = F.char_length("text")
    moved = F.floor(chars / 4).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), chars - moved), F.substring("next_text", F.lit(1), moved)))
    edited = edited.select("doc_id", chars.cast("long").alias("n_chars"), "edited", "packed", "next_packed")
    return edited.withColumn("edited_packed", fingerprint("edited")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_hex("packed").alias("fingerprint"),
        as_hex("edited_packed").alias("edited_fingerprint"),
        likeness("packed", "edited_packed").alias("near_edited"),
        likeness("packed", "next_packed").alias("near_next"),
    )
