"""Order MinHash: document fingerprints that are sensitive to edit distance.

A text is cut into k-mers of consecutive words, each numbered by how often it occurred
before. K-mer and number are hashed together, so that each repeat counts as a k-mer of its
own. The hashes are dealt into bins. Each bin selects its smallest few, puts them
back into text order and hashes them as a tuple. Two texts share
a bin's tuple if they share those k-mers in the same order: edits, moved passages and
other numbers of repeats all lower the number of shared tuples.

One hash per numbered k-mer serves all bins, so the work grows with the text alone. Null and
empty texts have an empty fingerprint, which is like another empty one only. Texts
with fewer words than a k-mer are one k-mer. All expressions are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS, SELECTED, BIN_BITS = 3, 2, 6
#: A long holds the upper bits of a hash and a position below them. Positions start anew
#: after 16 million words.
POSITION = (1 << 24) - 1


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def _hash(x: Column) -> Column:
    return F.shiftrightunsigned(x, 24)


def _pack(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.bitwiseAND(F.lit(POSITION)))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Adds the fingerprint: for each bin in use two digits for the bin and four for its tuple."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[ \t-\r]+"), "")
    out = docs.withColumn("_words", words)
    kmers = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - WORDS, F.lit(0))),
        lambda i: _pack(F.xxhash64(*[F.get(F.col("_words"), i + n) for n in range(WORDS)]), i.cast("long")))
    # Sorted, the occurrences of a k-mer stand together in text order.
    out = out.withColumn("_kmers", F.when(F.size("_words") > 0, F.sort_array(kmers)))
    out = out.withColumn("_firsts", F.filter(F.sequence(F.lit(0), F.size("_kmers") - 1), lambda j: (j == 0) | (
        _hash(F.get(F.col("_kmers"), j)) != _hash(F.get(F.col("_kmers"), j - 1)))))

    def occurrences(first: Column, n: Column) -> Column:
        after = F.coalesce(F.get(F.col("_firsts"), n + 1), F.size("_kmers"))
        return F.transform(F.slice("_kmers", first + 1, after - first), lambda x, number: F.when(
            number == 0, x).otherwise(_pack(F.xxhash64(_hash(x), number), x)))

    # Sorted again, a bin's k-mers stand together.
    out = out.withColumn("_kmers", F.sort_array(F.flatten(F.transform("_firsts", occurrences))))
    smallest = F.filter("_kmers", lambda x, j: (j < SELECTED) | (_bin(F.get(F.col("_kmers"), j - SELECTED)) != _bin(x)))
    out = out.withColumn("_smallest", smallest)

    def section(start: Column) -> Column:
        first = F.get(F.col("_smallest"), start)
        chosen = F.filter(F.slice("_smallest", start + 1, F.lit(SELECTED)), lambda x: _bin(x) == _bin(first))
        # With the position in the upper bits, sorting restores the order of the text.
        in_order = F.sort_array(F.transform(
            chosen, lambda x: F.shiftleft(x, 40).bitwiseOR(_hash(x))))
        digest = F.xxhash64(F.transform(in_order, lambda x: F.shiftleft(x, 24)))
        return F.substring(F.hex(_bin(first) * 65536 + digest.bitwiseAND(F.lit(65535)) + (1 << 24)), 2, 6)

    starts = F.filter(F.sequence(F.lit(0), F.size("_smallest") - 1), lambda j: (j == 0) | (
        _bin(F.get(F.col("_smallest"), j)) != _bin(F.get(F.col("_smallest"), j - 1))))
    sections = F.transform(starts, section)
    return out.withColumn(name, F.coalesce(F.lower(F.array_join(sections, "")), F.lit(""))).drop(
        "_words", "_kmers", "_firsts", "_smallest")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts that is common and in the same order, 0 to 1.

    With a share j of all k-mers in common, a bin of ``SELECTED`` agrees with
    probability j ** SELECTED; 2j / (1 + j) relates it to the length of one text.
    """
    def sections(x: Column) -> Column:
        return F.regexp_extract_all(x, F.lit("[0-9a-f]{6}"), F.lit(0))
    same = F.size(F.array_intersect(sections(a), sections(b)))
    bins = F.size(F.array_union(F.regexp_extract_all(a, F.lit("([0-9a-f]{2})[0-9a-f]{4}"), F.lit(1)),
                                F.regexp_extract_all(b, F.lit("([0-9a-f]{2})[0-9a-f]{4}"), F.lit(1))))
    j = F.pow(same / bins, F.lit(1.0 / SELECTED))
    return F.when(a == b, 1.0).otherwise(2 * j / (1 + j))
