"""SimHash near-duplicates, found with pivot distance tables.

The fingerprint of a text has a bit set if over half of the hashes of its word shingles
have it. Fingerprints within a few bits of each other are linked, and documents joined by
links form a group.

Every distinct fingerprint gets a table of its Hamming distances to fixed reference
fingerprints, the pivots. By the triangle inequality, two fingerprints whose distances to
any pivot differ by more than the allowed bits cannot be linked. Pairs are looked for among
fingerprints that agree in some blocks of bits, which every linked pair does; there, they
are ordered by the distance to the first pivot, so that a search ends where it differs by
too much, the other pivots discard most of the rest, and the survivors are verified bit by
bit. Pairs that known links already join are skipped, so a group of thousands of near copies
yields about as many links as it has members.

Null and empty texts have fingerprint zero and are linked like any other. Rows without an id
get the group of their fingerprint, if a row with an id has it, else none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.session import cut_lineage

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Reference fingerprints, spread at random; any would give right results.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
#: Shingles whose bits are counted at once, to bound the memory for very long texts.
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())], dtype=">u8")
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), CHUNK))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_simhash(docs: DataFrame, text_col: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprints(F.col(text_col)))


def block_masks(max_bits: int, spare: int = 2) -> list[int]:
    """Masks of which at least one is free of differences between any two linked fingerprints.

    The 64 bits are cut into max_bits + spare blocks; max_bits differences leave spare of
    them untouched.
    """
    cuts = [round(i * 64 / (max_bits + spare)) for i in range(max_bits + spare + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def bucket_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (indexes) that join all fingerprints of a bucket that chains of links join.

    The rows are ordered by bucket, then by distance to the first pivot. Each turn compares
    rows with the one ``step`` places on, in all buckets at once.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    group, at, step, found = np.arange(len(prints)), np.arange(len(prints)), 0, []
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[(bucket[at] == bucket[at + step]) & (table[at + step, 0] - table[at, 0] <= max_bits)]
        apart = at[group[at] != group[at + step]]
        near = apart[np.abs(table[apart] - table[apart + step]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            found.append((near, near + step))
            a, b = group[near], group[near + step]
            while len(a):
                np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
                group = _roots(group)
                a, b = group[a], group[b]
                a, b = a[a != b], b[a != b]
        if step & (step - 1) == 0 and len(at):  # now and then, leave out buckets that are one group
            first = np.concatenate([[True], bucket[1:] != bucket[:-1]])
            starts, which = np.flatnonzero(first), np.cumsum(first) - 1
            whole = np.minimum.reduceat(group, starts) == np.maximum.reduceat(group, starts)
            at = at[~whole[which[at]]]
    if not found:
        return np.array([], dtype=int), np.array([], dtype=int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): enough links between ``prints`` (node long, fingerprint long, each once) to join each group."""
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits)])
    first_pivot = int(PIVOTS[:1].view(np.int64)[0])
    keyed = prints.select("node", "fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "node", "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("bucket"))
    ordered = keyed.repartition("bucket").sortWithinPartitions(
        "bucket", F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(first_pivot))), "fingerprint")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            node = rows["node"].to_numpy()
            a, b = bucket_links(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
            return pd.DataFrame({"a": node[a], "b": node[b]})

        held: list[pd.DataFrame] = []  # the bucket that the next batch may continue
        for rows in batches:
            if not len(rows):
                continue
            bucket = rows["bucket"].to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1]))
            if last or (held and held[-1]["bucket"].iloc[-1] != bucket[0]):
                yield links(pd.concat([*held, rows[:last]]))
                held = []
            held.append(rows[last:])
        if held:
            yield links(pd.concat(held))

    return ordered.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row; a component is known by its smallest id."""
    prints = cut_lineage(with_simhash(docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col)), text_col,
                                      shingle).select("_id", "fingerprint"))
    nodes = prints.where("_id is not null").groupBy("fingerprint").agg(F.min("_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
