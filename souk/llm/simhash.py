"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is eight bytes. Two fingerprints that differ in at most three bits differ in at most three
bytes, so at least five bytes agree position by position. The index therefore files every distinct
fingerprint under positional bytes, pairs that meet are tallied by the positional bytes they share, those
below the guaranteed minimum are dropped, and the rest are verified bit by bit.

Filing under single bytes would put 1/256 of all fingerprints in each posting list. The lists here are
keyed by four positions at once: 14 sets of four positions suffice for every pair within three bits to
meet in at least one of them, and a list shrinks by a factor of 2**32 instead of 2**8.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.components import connected_components
from souk.llm.batches import map_batches
from souk.session import materialize

BYTES = 8


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set when over half the shingle hashes set it.

    Words are runs of anything but ASCII white space, with A-Z in lower case; repeats count. A text with
    fewer than ``width`` words has one shingle, and one without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):  # a long text needs 64 bytes of room per shingle
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint, mark) of every document: a bigint with the 64 bits, and a hash that tells texts apart."""
    def run(batches):
        for batch in batches:
            marks = [fingerprint(text, width) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(marks, np.int64), "mark": batch["mark"]})

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("mark")), run, "doc_id bigint, fingerprint bigint, mark bigint")


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``max_bits`` differing bytes leave at least one set untouched."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("fingerprints can be linked at up to 7 differing bits")
    choices = list(combinations(range(BYTES), min(4, BYTES - max_bits)))
    unmet, chosen = set(combinations(range(BYTES), max_bits)), []
    while unmet:
        chosen.append(max(choices, key=lambda c: sum(set(c).isdisjoint(m) for m in unmet)))
        unmet = {m for m in unmet if not set(chosen[-1]).isdisjoint(m)}
    return chosen


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Equal fingerprints were merged before, so the pairs stay few however many copies a document has: no
    more than 128 different 64-bit values can all lie within three bits of each other.
    """
    postings = F.array(*[F.struct(F.lit(i).alias("list"),
                                  F.col("fingerprint").bitwiseAND(_signed(sum(255 << 8 * p for p in places))).alias("key"))
                         for i, places in enumerate(posting_positions(max_bits))])
    index = distinct.select("fingerprint", F.inline(postings))
    left, right = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((differing.bitwiseAND(_signed(255 << 8 * p)) == 0).cast("int") for p in range(BYTES))
    return (left.join(right, ["list", "key"]).where("a < b")
            .where(shared >= BYTES - max_bits).where(F.bit_count(differing) <= max_bits)
            .select("a", "b").distinct())


def _grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first_id, component) of every distinct fingerprint; linked ones share a component."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is the
    smallest doc_id reachable through links, the document's own included. Documents without a doc_id take
    part, but never give a group its id (it is null when no member has one). Repeated rows stay repeated.
    """
    marked = materialize(fingerprints(docs, width), "fingerprints")
    member = _grouped(marked, max_bits)
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, one of them if several have it.

    Each row counts for itself, whatever rows share its doc_id, so a text that only occurs once is never lost.
    Rows without a doc_id come after the others of their group.
    """
    marked = materialize(fingerprints(docs, width), "fingerprints")
    texts = (marked.join(_grouped(marked, max_bits).select("fingerprint", "component"), "fingerprint")
             .groupBy("component", "doc_id", "mark").agg(F.count(F.lit(1)).alias("rows")))
    texts = materialize(texts, "grouped-texts")
    first = texts.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("_first"))
    chosen = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("mark") == F.col("_first.mark"))
    apart = texts.join(first, "component").where(~chosen | (F.col("rows") > 1))
    apart = materialize(apart.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), chosen.alias("_chosen")), "copies")
    same = docs["doc_id"].eqNullSafe(apart["_id"]) & (F.xxhash64(docs["text"]) == apart["_mark"])
    kept = docs.join(apart, same, "left_anti")
    repeated = apart.where("_chosen")  # rows equal in doc_id and text: one of them stays
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same).dropDuplicates(["_id", "_mark"]).select(*docs.columns))
