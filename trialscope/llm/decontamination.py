"""Benchmark decontamination with spaced seeds.

A seed is a mask over consecutive words: the hash of the words it keeps ignores
those it skips, so a passage is still found after words were replaced. Hashes of
all document positions meet those of the benchmark items; around each hit the two
texts are laid side by side and compared word by word.

Words are runs of letters and digits, lower-cased. Items with fewer words than a mask spans
are looked for word by word as a whole. Those of less than five words, null and empty ones are
not looked for: so short a passage is no evidence of a leak. Repeated items are reported under
each id, repeated documents once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.session import cut_lineage

#: 1: the word counts, 0: any word may stand there. Wherever a fifth of the words of a stretch
#: of 11 to 31 words are replaced, at least one mask fits in somewhere between them.
MASKS = ("01110110100", "00011101101", "01101011001", "11001001110", "11010100011", "10100010111", "00111110010")
#: Hashes of the benchmark that are sent to every executor, at most: each takes 50 bytes there, so these
#: take 200 MB. The items' words, one for every seven hashes or fewer, take less.
BROADCAST_HASHES = 4_000_000
LEAST_WORDS = 5


def passage_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(words: str, at: str, masks: tuple[str, ...]) -> Column:
    """The hashes of all masks laid at position ``at`` (from 0)."""
    return F.array(*[F.xxhash64(F.lit(n), *[F.get(F.col(words), F.col(at) + i)
                                            for i, keep in enumerate(mask) if keep == "1"])
                     for n, mask in enumerate(masks)])


def _positions(rows: DataFrame, words: str, at: str, seed: str, masks: tuple[str, ...]) -> DataFrame:
    """One row for each position and mask."""
    span = len(masks[0])
    placed = rows.where(F.size(words) >= span).withColumn(
        at, F.explode(F.sequence(F.lit(0), F.size(words) - span)))
    return placed.withColumn(seed, F.explode(_seeds(words, at, masks)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", masks: tuple[str, ...] = MASKS,
               reach: int = 10, likeness: float = 0.8) -> DataFrame:
    """(id, item, n_hits, overlap): the benchmark items that each document repeats.

    Texts are compared over stretches from ``reach`` words before a place to ``reach``
    words after the mask that is laid there, as far as both texts go. A hit counts if at
    least ``likeness`` of the words agree in a stretch that holds its seed. ``overlap`` is
    the best such share, ``n_hits`` the number of hits that count. With the masks, reach
    and likeness given here, no stretch that is alike enough is missed.
    """
    span = len(masks[0])
    items = cut_lineage(benchmark.select(F.col(item_col).alias("_item"),
                             passage_words(F.col(item_text_col)).alias("_item_words")))
    targets = _positions(items, "_item_words", "_item_at", "_seed", masks).drop("_item_words")
    long_items = items.where(F.size("_item_words") >= span).select(F.col("_item").alias("_long_item"), "_item_words")
    if targets.count() <= BROADCAST_HASHES:
        targets, long_items = F.broadcast(targets), F.broadcast(long_items)
    texts = docs.select(F.col(id_col).alias("_doc"), passage_words(F.col(text_col)).alias("_words"))
    hits = _positions(texts, "_words", "_at", "_seed", masks).join(targets, "_seed").join(
        long_items, F.col("_item") == F.col("_long_item"))
    before = F.least(F.lit(2 * reach), F.col("_at"), F.col("_item_at"))
    length = F.least(before + span + 2 * reach, F.size("_words") - F.col("_at") + before,
                     F.size("_item_words") - F.col("_item_at") + before)
    # A hit leaves the join with the two stretches alone. As a plain column the cut would be merged into the
    # comparison, and each hit would carry a copy of its whole document up to there.
    stretches = F.array(F.struct(F.slice("_words", F.col("_at") - before + 1, length).alias("_a"),
                                 F.slice("_item_words", F.col("_item_at") - before + 1, length).alias("_b")))
    sides = hits.select("_doc", "_item", before.alias("_before"), F.inline(stretches))
    agreeing = F.array_join(F.zip_with("_a", "_b", lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    sides = sides.select("_doc", "_item", "_before", agreeing.alias("_same"))

    def stretch_share(place: Column) -> Column:
        start = F.greatest(place - reach, F.lit(0))
        size = F.least(place + span + reach, F.length("_same")) - start
        return F.length(F.replace(F.substring("_same", start + 1, size), F.lit("0"), F.lit(""))) / size

    places = F.sequence(F.greatest(F.col("_before") - reach, F.lit(0)),
                        F.least(F.col("_before") + reach, F.length("_same") - span))
    sides = sides.select("_doc", "_item", F.array_max(F.transform(places, stretch_share)).alias("_share"))
    share = F.col("_share")
    found = sides.groupBy("_doc", "_item").agg(
        F.count_if(share >= likeness).alias("n_hits"), F.max(share).alias("overlap")).where(F.col("overlap") >= likeness)
    short = items.where(F.size("_item_words").between(LEAST_WORDS, span - 1))
    # At most span - LEAST_WORDS lengths.
    for length in [r[0] for r in short.select(F.size("_item_words")).distinct().collect()]:
        found = found.unionByName(_whole_items(texts, short, length))
    return found.withColumnsRenamed({"_doc": id_col, "_item": item_col})


def _whole_items(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Where items of ``length`` words stand in texts, word for word."""
    targets = items.where(F.size("_item_words") == length).select("_item", F.array_join("_item_words", " ").alias("_passage"))
    places = texts.where(F.size("_words") >= length).select("_doc", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("_words") - length + 1),
        lambda at: F.array_join(F.slice("_words", at, length), " "))).alias("_passage"))
    return places.join(targets, "_passage").groupBy("_doc", "_item").agg(
        F.count(F.lit(1)).alias("n_hits"), F.lit(1.0).alias("overlap"))
