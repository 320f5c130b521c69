"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark text when tiles, that is non-overlapping runs of at least five
words that both hold, cover 80 % of the benchmark text. Tiles may lie in any order, so a passage whose
sentences were shuffled or spread over the document still counts.

Only words inside a run of shared five-word seeds can be part of a tile. One scan of the corpus keeps just
those stretches, which are few; what follows (the join of shared seeds, the tiling of each pair that meets,
the coverage) works on them and never on whole documents.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import map_batches
from souk.session import materialize

WORD = re.compile(r"\w+")
FILTER_BITS = 26  # the seed filter sent to executors takes 2**26 bits, 8 MB, whatever the benchmark's size
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


class WordCodes(dict):
    """A 64-bit code for each word, remembered as it is asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return code

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every window of ``size`` codes, modulo 2**64.

    Prefix sums of the codes times rising powers of an odd base give each window in one subtraction; the
    inverse power brings windows at different places to the same scale.
    """
    if len(codes) < size:
        return np.empty(0, np.uint64)
    rising = np.multiply.accumulate(np.full(len(codes), BASE))
    falling = np.multiply.accumulate(np.full(len(codes) - size + 1, UNBASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * rising, dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * falling


def tiles(text: np.ndarray, pattern: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two code sequences: (length, place in text, place in pattern) of each tile.

    The search length starts at the pattern's and halves down to ``shortest``. At each length the free
    windows of both sides are compared by their Karp-Rabin hashes, hits are extended as far as free codes
    agree, and the longest are marked first; what a marked tile cuts short is looked at again.
    """
    free_text, free_pattern = np.ones(len(text), bool), np.ones(len(pattern), bool)
    found, size = [], len(pattern)
    while size >= shortest:
        while matches := _matches(text, pattern, free_text, free_pattern, size):
            for length, i, j in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
                if free_text[i:i + length].all() and free_pattern[j:j + length].all():
                    free_text[i:i + length] = free_pattern[j:j + length] = False
                    found.append((length, i, j))
        size = max(size // 2, shortest) if size > shortest else 0
    return found


def _free_windows(codes: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    taken = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(taken[size:] == taken[:-size]) if len(codes) >= size else np.empty(0, int)
    return at, window_hashes(codes, size)[at]


def _matches(text, pattern, free_text, free_pattern, size) -> list[tuple[int, int, int]]:
    """The longest match at each place of the pattern where free runs of ``size`` codes or more agree."""
    places, hashes = _free_windows(text, free_text, size)
    by_hash = defaultdict(list)
    wanted, wanted_hashes = _free_windows(pattern, free_pattern, size)
    shared = np.isin(hashes, wanted_hashes)
    for place, key in zip(places[shared].tolist(), hashes[shared].tolist()):
        by_hash[key].append(place)
    best, reached = [], {}
    for j, key in zip(wanted.tolist(), wanted_hashes.tolist()):
        longest = (0, 0, 0)
        for i in by_hash.get(key, ()):
            if reached.get(i - j, -1) >= j:  # inside a match that began earlier on this diagonal
                continue
            length = 0
            while (i + length < len(text) and j + length < len(pattern) and free_text[i + length]
                   and free_pattern[j + length] and text[i + length] == pattern[j + length]):
                length += 1
            reached[i - j] = j + length - 1
            longest = max(longest, (length, i, j), key=lambda m: m[0])
        if longest[0] >= size:
            best.append(longest)
    return best


def benchmark_seeds(benchmark: DataFrame, shortest: int) -> DataFrame:
    """(seed, item_key) for every run of ``shortest`` words of every benchmark text; item_key is its md5."""
    def run(batches):
        codes = WordCodes()
        for batch in batches:
            for text in batch["text"]:
                seeds = np.unique(window_hashes(codes.of(WORD.findall(text.lower())), shortest)).view(np.int64)
                yield pd.DataFrame({"seed": seeds, "item_key": hashlib.md5(text.encode()).hexdigest()})

    return benchmark.select("text").where("text is not null").mapInPandas(run, "seed bigint, item_key string").distinct()


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit per possible remainder of a seed: which remainders occur. Its size is fixed."""
    place = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = (seeds.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits")))
    filled = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for row in bits.toLocalIterator():
        filled[row["at"]] = row["bits"]
    return filled.view(np.uint64)


def shared_stretches(docs: DataFrame, seeds: DataFrame, shortest: int) -> DataFrame:
    """Documents that may share a seed: doc_id, text_key (md5), the shared stretches and their seeds."""
    sent = docs.sparkSession.sparkContext.broadcast(seed_filter(seeds))

    def run(batches):
        codes, known = WordCodes(), sent.value
        for batch in batches:
            rows = []
            for name, text in zip(batch["doc_id"], batch["text"]):
                words = WORD.findall(text.lower())
                hashes = window_hashes(codes.of(words), shortest)
                hit = known[(hashes >> np.uint64(6)) & np.uint64(len(known) - 1)] >> (hashes & np.uint64(63)) & np.uint64(1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                if len(edges):
                    runs = [" ".join(words[a:b + shortest - 1]) for a, b in edges.reshape(-1, 2)]
                    rows.append((name, hashlib.md5(text.encode()).hexdigest(), runs,
                                 np.unique(hashes[hit != 0]).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "stretches", "seeds"])

    return map_batches(docs.select("doc_id", "text").where("text is not null"), run,
                       "doc_id bigint, text_key string, stretches array<string>, seeds array<bigint>")


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, covered: float = 0.8) -> DataFrame:
    """Which documents hold which benchmark texts: doc_id, item_id, coverage, tiles and text_key.

    ``coverage`` is the share of the benchmark text's words inside tiles of at least ``shortest`` words;
    only pairs that reach ``covered`` are returned. Words are compared in lower case without punctuation.
    Null texts, and benchmark texts of fewer than ``shortest`` words, match nothing. Repeated documents and
    benchmark texts give a row each.
    """
    seeds = materialize(benchmark_seeds(benchmark, shortest), "benchmark-seeds")
    stretches = materialize(shared_stretches(docs, seeds, shortest), "shared-stretches")
    texts = stretches.dropDuplicates(["text_key"])
    items = benchmark.select("item_id", F.md5("text").alias("item_key"), F.col("text").alias("item"))
    pairs = (texts.select("text_key", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("text_key", "item_key").distinct()
             .join(texts.select("text_key", "stretches"), "text_key")
             .join(items.select("item_key", "item").dropDuplicates(["item_key"]), "item_key"))

    def run(batches):
        codes = WordCodes()
        for batch in batches:
            rows = []
            for key, item_key, runs, item in zip(batch["text_key"], batch["item_key"], batch["stretches"], batch["item"]):
                pattern = codes.of(WORD.findall(item.lower()))
                parts = [x for k, words in enumerate(runs) for x in (np.array([k], np.uint64), codes.of(words.split(" ")))]
                found = tiles(np.concatenate(parts), pattern, shortest)  # the running number keeps stretches apart
                rows.append((key, item_key, sum(length for length, _, _ in found) / len(pattern), len(found)))
            yield pd.DataFrame(rows, columns=["text_key", "item_key", "coverage", "tiles"])

    tiled = pairs.mapInPandas(run, "text_key string, item_key string, coverage double, tiles int")
    return (stretches.select("doc_id", "text_key").join(tiled.where(F.col("coverage") >= covered), "text_key")
            .join(items.select("item_id", "item_key"), "item_key")
            .select("doc_id", "item_id", "coverage", "tiles", "text_key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, covered: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns; those with a null text stay."""
    found = contaminated(docs, benchmark, shortest, covered).select(F.col("text_key").alias("_held")).distinct()
    return docs.join(materialize(found, "contaminated"), F.md5(docs["text"]) == F.col("_held"), "left_anti")
