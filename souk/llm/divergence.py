"""Audit how far the sources of each language differ in the words they use.

Every language keeps the terms that enough of its documents hold. The sorted terms become transducers of a
bounded number of terms each, and the texts are read a second time against them: a task counts the words of
its texts and sends them to the transducer of their alphabetical range, which drops unknown words and turns
the others into numbers. From there on only numbers are counted, compared and ranked, and as they follow the
terms' order they also break ties. No task needs the whole vocabulary, which grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.transducer import Transducer
from souk.llm.words import blocks, split_words
from souk.operators.ranking import keyed_position
from souk.session import materialize

# Terms are runs of Latin letters, with A-Z in lower case, and of characters beyond ASCII.
LETTERS = np.array([b | 32 if chr(b).isupper() else b if chr(b).islower() else 0 for b in range(128)] + [*range(128, 256)], np.uint8)
SCALE = 1_000_000_000


def _tallies(batch: pa.RecordBatch, columns: list[str]) -> tuple[pa.Array, pd.DataFrame, np.ndarray, np.ndarray]:
    """A batch's distinct terms, the groups its rows form by ``columns``, and for each word its term and its row."""
    words, rows = split_words(batch["text"], LETTERS)
    coded = words.dictionary_encode()
    groups = batch.select(columns).to_pandas()
    return coded.dictionary, groups, coded.indices.to_numpy().astype(np.int64), rows


def kept_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """(lang, term, place): the terms in at least ``least`` documents of a language, numbered from 0 in byte order."""
    def count(batches):
        for batch in blocks(batches):
            terms, groups, codes, rows = _tallies(batch, ["lang"])
            langs, names = pd.factorize(groups["lang"])
            once = np.unique(rows * len(terms) + codes) if len(codes) else codes  # a term once for each document
            found, docs_with = np.unique(langs[once // max(1, len(terms))] * len(terms) + once % max(1, len(terms)), return_counts=True)
            yield pa.record_batch([pa.array(names.take(found // max(1, len(terms)))), terms.take(pa.array(found % max(1, len(terms)))).cast(pa.binary()),
                                   pa.array(docs_with)], ["lang", "term", "docs"])

    held = docs.select("lang", "text").mapInArrow(count, "lang string, term binary, docs bigint")
    kept = held.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term")
    return materialize(keyed_position(kept, ["lang"], [F.col("term")], "place").withColumn("place", F.col("place") - 1), "kept-terms")


def transducers(terms: DataFrame, size: int) -> DataFrame:
    """One transducer for every ``size`` neighbouring terms of a language: (lang, range, first term, four arrays)."""
    def build(key, rows):
        words = sorted(rows["term"])
        return pd.DataFrame([(*key, words[0], len(words), Transducer.of(words).to_bytes())], columns=["lang", "range", "first", "terms", "parts"])

    ranged = terms.select("lang", F.floor(F.col("place") / size).alias("range"), "term")
    return materialize(ranged.groupBy("lang", "range").applyInPandas(build, "lang string, range bigint, first binary, terms int, parts array<binary>"),
                       "transducers")


BUNDLE = "lang string, range bigint, copy int, parts array<binary>, sources array<string>"


def term_counts(docs: DataFrame, terms: DataFrame, range_terms: int = 1 << 16) -> DataFrame:
    """(lang, source, place, count): how often each kept term occurs in each source, without zeros.

    A task sends one row of counted words to each range. Each transducer is read by several tasks where there
    are fewer transducers than tasks, so frequent words or a single large range do not wait for one of them.
    """
    spark = docs.sparkSession
    automata = transducers(terms, range_terms)
    starts = {}
    for row in automata.select("lang", "range", "first").orderBy("lang", "range").toLocalIterator():  # one per 65,536 terms
        starts.setdefault(row["lang"], []).append(bytes(row["first"]))
    copies = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // max(1, sum(map(len, starts.values()))))

    def route(batches):
        sent = 0
        for batch in blocks(batches):
            found, groups, codes, rows = _tallies(batch, ["lang", "source"])
            sources, names = pd.factorize(groups["source"])
            for lang in groups["lang"].unique():
                if lang not in starts:
                    continue
                here = (groups["lang"] == lang).to_numpy()[rows]
                pairs, counts = np.unique(codes[here] * len(names) + sources[rows[here]], return_counts=True)
                used, which = np.unique(pairs // len(names), return_inverse=True)
                words = found.take(pa.array(used)).to_pylist()
                ranges = np.array([bisect_right(starts[lang], word) - 1 for word in words], np.int64)
                for part in np.unique(ranges[ranges >= 0]):  # words before the first kept term are unknown
                    chosen = np.flatnonzero(ranges == part)
                    mine = ranges[which] == part
                    parts = [b"".join(words[i] for i in chosen), np.cumsum([len(words[i]) for i in chosen], dtype=np.int64).tobytes(),
                             np.searchsorted(chosen, which[mine]).astype(np.int64).tobytes(),
                             (pairs[mine] % len(names)).astype(np.int64).tobytes(), counts[mine].astype(np.int64).tobytes()]
                    sent += 1
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "range": int(part), "copy": sent % copies, "parts": parts,
                                                       "sources": names.tolist()}], BUNDLE_SCHEMA)

    def recount(batches):
        current, automaton, tally = None, None, {}

        def counted():
            for source, counts in tally.items():
                held = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": current[0], "source": source, "place": current[1] * range_terms + held, "count": counts[held]})
            tally.clear()

        for batch in batches:
            for row in batch.itertuples():
                if row.sources is None:  # a transducer comes before the words of its range
                    yield from counted()
                    current, automaton, size = (row.lang, row.range), Transducer.from_bytes(*row.parts), int(row.terms)
                    continue
                letters, ends, word, source, count = (np.frombuffer(p, t) for p, t in zip(row.parts, [np.uint8] + [np.int64] * 4))
                place = automaton.places(letters, ends)[word]
                for i, name in enumerate(row.sources):
                    mine = (source == i) & (place >= 0)
                    if mine.any():
                        np.add.at(tally.setdefault(name, np.zeros(size, np.int64)), place[mine], count[mine])
                if len(tally) > 256:
                    yield from counted()
        yield from counted()

    streamed = docs.select("lang", "source", "text").mapInArrow(route, BUNDLE).withColumn("terms", F.lit(None).cast("int"))
    readers = automata.select("lang", "range", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), "parts",
                              F.lit(None).cast("array<string>").alias("sources"), "terms")
    routed = readers.unionByName(streamed).repartition("lang", "range", "copy")
    ordered = routed.sortWithinPartitions("lang", "range", "copy", F.col("sources").isNotNull())
    counts = ordered.mapInPandas(recount, "lang string, source string, place bigint, count bigint")
    return materialize(counts.groupBy("lang", "source", "place").agg(F.sum("count").alias("count")), "term-counts")


BUNDLE_SCHEMA = pa.schema([("lang", pa.string()), ("range", pa.int64()), ("copy", pa.int32()), ("parts", pa.list_(pa.binary())),
                           ("sources", pa.list_(pa.string()))])


def _share(count: str, total: str) -> Column:
    """A term's share of ``total`` words in billionths, one up and rounded down; every term counts once more than it occurs."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20,0)) * ({count} + 1)) div ({total} + kept)").cast("bigint")


def _gap(p: str, q: str) -> Column:
    """How far share p lies from share q, squared and relative to q, rounded down."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def _pair_gaps(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value): for every ordered pair of a language's sources, the sum of gaps over all kept terms.

    Terms that neither source holds all have one gap, and those only one of them holds have as many gaps as
    there are different counts. So only terms that both hold are compared one by one.
    """
    def side(prefix, df, *more):
        return df.select("lang", *(F.col(c).alias(f"{prefix}_{c}") for c in ("source", "unseen", *more)))

    spread = materialize(counts.groupBy("lang", "source", "unseen", "share").agg(F.count(F.lit(1)).alias("n")), "share-counts")
    others = F.col("p_source") != F.col("q_source")
    every = side("p", groups, "kept").join(side("q", groups), "lang").where(others)
    parts = [every.select("lang", "p_source", "q_source", (_gap("p_unseen", "q_unseen") * F.col("p_kept")).alias("gap")),
             side("p", spread, "share", "n").join(side("q", groups), "lang").where(others)
             .select("lang", "p_source", "q_source", ((_gap("p_share", "q_unseen") - _gap("p_unseen", "q_unseen")) * F.col("p_n")).alias("gap")),
             side("p", groups).join(side("q", spread, "share", "n"), "lang").where(others)
             .select("lang", "p_source", "q_source", ((_gap("p_unseen", "q_share") - _gap("p_unseen", "q_unseen")) * F.col("q_n")).alias("gap")),
             side("p", counts, "share", "place").join(side("q", counts, "share", "place").withColumnRenamed("lang", "_lang"),
                                                      (F.col("lang") == F.col("_lang")) & (F.col("p_place") == F.col("q_place"))).where(others)
             .select("lang", "p_source", "q_source", (_gap("p_share", "q_share") - _gap("p_share", "q_unseen")
                                                      - _gap("p_unseen", "q_share") + _gap("p_unseen", "q_unseen")).alias("gap"))]
    gaps = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return gaps.groupBy("lang", F.col("p_source").alias("source"), F.col("q_source").alias("item")).agg(F.sum("gap").alias("value"))


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200, range_terms: int = 1 << 16) -> DataFrame:
    """Compare the word use of each source with the other sources of its language and with the language as a whole.

    Returns (lang, source, part, item, value, rank). In part ``pair``, item is another source of the language
    and value how far the two lie apart over all kept terms. In part ``term``, item is a term that the source
    uses more than the language does, and value by how much; only the ``top`` ranks are returned. Ranks run from
    the largest value down, ties in byte order of the item. All arithmetic is exact.

    ``docs`` has the columns text, lang and source; others are ignored, and nulls count as ''. Repeated rows
    count as documents of their own. A source without any kept term still has pairs, with value 0 if its language
    keeps no term. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    terms = kept_terms(docs, least)
    counts = term_counts(docs, terms, range_terms)
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = (docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(kept, "lang", "left").fillna(0, ["total", "kept"]))
    groups = groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))  # a row for each source
    groups = materialize(groups.withColumn("unseen", F.when(F.col("kept") > 0, _share("0", "total")).otherwise(1)), "source-totals")
    shares = materialize(counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total")), "term-shares")

    def ranked(df, *tie):
        return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), *tie)).alias("rank")

    pairs = _pair_gaps(groups, shares)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked(pairs, "item"))
    overall = shares.groupBy("lang", "place").agg(F.sum("count").alias("everywhere"), F.first("lang_total").alias("lang_total"), F.first("kept").alias("kept"))
    overall = overall.select("lang", "place", _share("everywhere", "lang_total").alias("common"))
    above = shares.join(overall, ["lang", "place"]).where("share > common").withColumn("value", _gap("share", "common"))
    best = above.select("lang", "source", "place", "value", ranked(above, "place")).where(F.col("rank") <= top)
    named = best.join(terms, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")
    return pairs.unionByName(named)
