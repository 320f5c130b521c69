"""Language identification, word by word, with a linear-chain conditional random field.

Each word is described by its affixes, letter n-grams and whether a language's lexicon has it. Learned
transitions say how likely a text is to go on in its language, so a short or shared word takes the label of
its neighbours while a real switch still shows. Forward-backward gives every word its probabilities, and a
document's language is the one with most probability over all its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.toxicity import held_out

# Runs of letters; longer ones, as in scripts without spaces, are read as several words.
LETTERS = re.compile(r"[^\W\d_]{1,40}")
BUCKETS = 1 << 15


def letter_words(text: str) -> list[str]:
    """The words of a text in lower case. Numerals such as \u00bd or \u2167 pass for letters in patterns, but are none."""
    words = LETTERS.findall(text.lower())
    if words and not "".join(words).isalpha():
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


class Buckets(dict):
    """The hashed trait number of a letter sequence, remembered as it is asked for."""

    def __missing__(self, name: str) -> int:
        if len(self) > 200_000:
            self.clear()
        number = self[name] = zlib.crc32(name.encode("utf-8", "replace")) % BUCKETS
        return number


BUCKET_OF = Buckets()


def word_traits(word: str, lexicon: dict[str, int]) -> list[int]:
    """Trait numbers of a lower-case word: affixes, letter pairs and triples, and lexicon entry."""
    framed = f"<{word}>"
    names = [framed[:4], framed[-4:], *map("".join, zip(framed, framed[1:])), *map("".join, zip(framed, framed[1:], framed[2:]))]
    found = [*map(BUCKET_OF.__getitem__, names)]
    if word in lexicon:
        found.append(BUCKETS + lexicon[word])
    return found


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected transitions, of many chains at once.

    ``scores`` has a row of label scores per word, chain after chain. Chains are sorted by length, so step t
    handles the t-th words of all chains that still go on in one go, whatever their lengths.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move, ahead = np.exp(transitions), np.empty_like(emit)
    state = np.tile(np.exp(start), (len(lengths), 1))
    for t, n in enumerate(going):
        at = begins[:n] + t
        state = (state[:n] @ move if t else state[:n]) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    out, pairs = np.empty_like(emit), np.zeros_like(move)
    back = np.ones((0, emit.shape[1]))
    for t in range(len(going) - 1, -1, -1):
        n, at = going[t], begins[:going[t]] + t
        if n > len(back):  # chains that end here
            back = np.concatenate([back, np.ones((n - len(back), emit.shape[1]))])
        both = ahead[at] * back
        out[at] = both / both.sum(axis=1, keepdims=True)
        if t:
            coming = back * emit[at]
            before = ahead[at - 1]
            joint = (before @ move * coming).sum(axis=1, keepdims=True)
            pairs += (before / joint).T @ coming * move
            back = coming @ move.T
            back /= back.sum(axis=1, keepdims=True)
    return out, pairs


class LanguageModel:
    """Trait weights, transitions, start scores and lexicon for a fixed list of languages."""

    def __init__(self, languages: list[str], lexicon: dict[str, int]):
        size = len(languages)
        self.languages, self.lexicon = languages, lexicon
        self.weights = np.zeros((BUCKETS + len(lexicon), size))
        self.transitions, self.start = np.eye(size) * 2.0, np.zeros(size)

    @classmethod
    def train(cls, lines: list[tuple[str, str]], rounds: int = 40, rate: float = 0.2, lexicon_size: int = 4000) -> "LanguageModel":
        """Fit to (language, line) pairs.

        Three lines at a time, in an order set by their hash, form one chain: so the chains switch language
        as real mixed texts do, and the transitions have something to learn from.
        """
        lines = [(lang, letter_words(line)[:400]) for lang, line in lines]
        lines = sorted(((lang, words) for lang, words in lines if words), key=lambda x: zlib.crc32("".join(x[1]).encode()))
        counts = pd.Series([word for _, words in lines for word in words], dtype=object).value_counts(sort=False)
        frequent = counts[counts > 2].sort_index().sort_values(ascending=False, kind="stable").index[:lexicon_size]
        languages = sorted({lang for lang, _ in lines})
        model = cls(languages, {word: i for i, word in enumerate(frequent)})
        if len(languages) < 2:
            return model
        label = {lang: i for i, lang in enumerate(languages)}
        truth = np.array([label[lang] for lang, words in lines for _ in words])
        sizes = np.array([len(words) for _, words in lines])
        lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), 3))
        vocabulary: dict[str, int] = {}
        ids = np.array([vocabulary.setdefault(word, len(vocabulary)) for _, words in lines for word in words])
        found = [word_traits(word, model.lexicon) for word in vocabulary]
        of_word, traits = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
        firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        follows = np.ones(len(truth), bool)
        follows[firsts] = False
        size, after = len(languages), np.flatnonzero(follows)
        seen = np.zeros((size, size))
        np.add.at(seen, (truth[after - 1], truth[after]), 1)
        hot = np.eye(size)[truth]
        squares = [np.full_like(x, 1e-6) for x in (model.weights, model.transitions, model.start)]
        by_word = np.zeros((len(found), size))
        edges = np.concatenate([[0], np.cumsum([len(f) for f in found])[:-1]])
        for _ in range(rounds):
            scores = np.add.reduceat(model.weights[traits], edges, axis=0)
            chances, pairs = forward_backward(scores[ids], lengths, model.transitions, model.start)
            missing = hot - chances
            for k in range(size):
                by_word[:, k] = np.bincount(ids, missing[:, k], len(found))
            slope = np.stack([np.bincount(traits, by_word[of_word, k], len(model.weights)) for k in range(size)], axis=1)
            steps = (slope - 0.1 * model.weights, seen - pairs - 0.1 * model.transitions, missing[firsts].sum(axis=0))
            for value, step, square in zip((model.weights, model.transitions, model.start), steps, squares):
                square += step ** 2
                value += rate * step / np.sqrt(square)
        return model


def fit_languages(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Train on one line of each of about ``per_language`` documents per language, outside the held-out fold.

    Documents and lines are picked by hash. Only text and lang are used; rows with either null are skipped.
    """
    usable = docs.where("lang is not null and text is not null").where(~held_out())
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return LanguageModel([], {})
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) > 20)
    line = F.get(lines, F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(lines), F.lit(1))).cast("int"))
    picked = usable.where(draw < shares[F.col("lang")]).select("lang", line.alias("line")).where("line is not null")
    return LanguageModel.train([(row["lang"], row["line"]) for row in picked.toLocalIterator()])


def language_column(model: LanguageModel, at_once: int = 400_000):
    """A column function from a text to (lang_pred, score, switches); see ``identify_languages``."""

    @F.pandas_udf("lang_pred string, score double, switches bigint")
    def languages(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        table = np.zeros((1 << 16, max(1, len(model.languages))), np.float32)

        def scores_of(words):
            nonlocal table
            if len(known) + len(words) > 600_000:
                known.clear()
            if new := [*set(words).difference(known)]:
                found = [word_traits(word, model.lexicon) for word in new]
                firsts = np.cumsum([0, *map(len, found[:-1])])
                while len(known) + len(new) > len(table):
                    table = np.concatenate([table, np.zeros_like(table)])
                table[len(known):len(known) + len(new)] = np.add.reduceat(model.weights[[*chain(*found)]], firsts, axis=0)
                known.update(zip(new, range(len(known), len(known) + len(new))))
            return table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

        def decided(waiting):
            lengths = np.array([len(scores) for scores in waiting])
            chances, _ = forward_backward(np.concatenate(waiting), lengths, model.transitions, model.start)
            firsts = np.cumsum(lengths) - lengths
            shares = np.add.reduceat(chances, firsts, axis=0) / lengths[:, None]
            best = chances.argmax(axis=1)
            changes = np.concatenate([[0], best[1:] != best[:-1]])
            changes[firsts] = 0
            names = np.array(model.languages, object)[shares.argmax(axis=1)]
            return zip(names, np.clip(shares.max(axis=1), 0, 1), np.add.reduceat(changes, firsts))

        for batch in texts:
            out, waiting, places, size = [("und", 0.0, 0)] * len(batch), [], [], 0
            for i, text in enumerate([*batch, None]):
                words = letter_words(text) if text and model.languages else []
                if words:
                    waiting.append(scores_of(words))
                    places.append(i)
                    size += len(words)
                if waiting and (size > at_once or i == len(batch)):
                    for place, found in zip(places, decided(waiting)):
                        out[place] = found
                    waiting, places, size = [], [], 0
            yield pd.DataFrame(out, columns=["lang_pred", "score", "switches"])

    return languages


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score (that language's share of all words) and switches.

    ``switches`` counts neighbouring words whose likeliest languages differ. A text that is null or has no
    letter is ``und`` with score 0, as is every text when the model knows no language.
    """
    found = docs.select("doc_id", held_out().alias("held_out"), language_column(model)("text").alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a language, with all their columns; texts that are null or have no letter go.

    A model that knows no language cannot tell any apart, so then every text with a letter stays.
    """
    model = model if model.languages else LanguageModel(["any"], {})
    return docs.where(language_column(model)("text")["lang_pred"] != "und")
