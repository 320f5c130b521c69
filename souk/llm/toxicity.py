"""Toxicity scores by non-negative positive-unlabelled learning.

Labelled toxic texts are certain; texts without that label are a mix of clean and missed toxic ones. The
classifier is therefore trained on confirmed toxic examples against unlabelled text: the risk of calling
unlabelled text toxic is corrected by the share of toxic text expected in it (the class prior), and is kept
from turning negative, which would be overfitting.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import map_batches

LETTERS = re.compile(r"[^\W\d_]+")
STEM = 5


def traits(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case, and their first letters as stems."""
    words = set(LETTERS.findall((text or "").lower()))
    return words | {f"{word[:STEM]}*" for word in words if len(word) > STEM}


def _matrix(texts: list[str], places: dict[str, int]) -> np.ndarray:
    rows = np.zeros((len(texts), len(places)), np.float32)
    for row, text in zip(rows, texts):
        row[[places[t] for t in traits(text) if t in places]] = 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(toxic: list[str], unlabelled: list[str], prior: float, vocabulary: int = 1000, steps: int = 250,
          rate: float = 0.08, decay: float = 1e-4) -> tuple[float, dict[str, float]]:
    """A bias and a weight per trait, from toxic texts, unlabelled texts and the toxic share among the latter.

    Traits enter by how much more often toxic texts have them than unlabelled ones, beyond what chance
    gives. The weights minimise prior * toxic loss + max(0, unlabelled loss - prior * toxic texts' loss as
    clean) by gradient steps; while the bracket is negative, only its own part is undone.
    """
    toxic = sorted(set(toxic))
    seen = Counter(t for text in toxic for t in traits(text))
    common = Counter(t for text in unlabelled for t in traits(text) if t in seen)
    surplus = {}
    for trait, count in seen.items():
        expected = (common[trait] + 0.5) * len(toxic) / len(unlabelled)
        if count > 2 * expected and (odds := count * math.log(count / expected) - (count - expected)) > 12:
            surplus[trait] = odds  # log odds against chance
    places = {trait: i for i, trait in enumerate(sorted(surplus, key=lambda t: (-surplus[t], t))[:vocabulary])}
    p, u = _matrix(toxic, places), _matrix(unlabelled, places)
    weights, bias = np.zeros(len(places), np.float32), math.log(prior / (1 - prior))
    speed, scale = np.zeros(len(places) + 1), np.zeros(len(places) + 1)
    for step in range(1, steps + 1):
        on_p, on_u = _sigmoid(p @ weights + bias), _sigmoid(u @ weights + bias)
        clean_risk = np.logaddexp(0, u @ weights + bias).mean() - prior * np.logaddexp(0, p @ weights + bias).mean()
        as_clean = np.append(u.T @ on_u / len(u) - prior * (p.T @ on_p) / len(p), on_u.mean() - prior * on_p.mean())
        as_toxic = prior * np.append(p.T @ (on_p - 1) / len(p), (on_p - 1).mean())
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        slope[:-1] += decay * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.999 * scale + 0.001 * slope ** 2
        move = rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = (weights - move[:-1]).astype(np.float32), float(bias - move[-1])
    return bias, dict(zip(places, weights.tolist()))


def held_out(key: Column | str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model learns from; null ids do."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 8000) -> tuple[float, dict[str, float]]:
    """Train on rows outside the held-out fold.

    At most about ``most_toxic`` toxic and ``most_unlabelled`` other texts are gathered, picked by a hash
    of their ids; these bounds keep training the same size on any corpus. The class prior is the share of
    toxic rows among the labelled ones. Raises no error without toxic examples: all scores are then low.
    """
    known = labels.where("toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rows = docs.where(~held_out()).count()
    if not counts[1] or not rows:
        return -4.0, {}
    draw = F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    toxic = known.where("toxic = 1").where(draw < most_toxic / counts[1]).select("doc_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = [row["text"] for row in texts.join(toxic, "doc_id").select("text").toLocalIterator()]
    mixed = [row["text"] for row in texts.where(~held_out()).where(draw < most_unlabelled / rows).select("text").toLocalIterator()]
    if not examples or not mixed:
        return -4.0, {}
    return train(examples, mixed, min(max(counts[1] / counts[0], 0.001), 0.9))


def score_toxicity(docs: DataFrame, model: tuple[float, dict[str, float]]) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5 up) for every document.

    Only the text counts. Null and empty texts get the score of a text without any trait.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a bounded vocabulary

    def run(batches):
        bias, weights = sent.value
        by_word: dict[str, tuple] = {}

        def parts(word):
            found = [t for t in (word, f"{word[:STEM]}*" if len(word) > STEM else "") if t in weights]
            if len(by_word) > 500_000:
                by_word.clear()
            by_word[word] = found
            return found

        for batch in batches:
            sums = []
            for text in batch["text"]:
                words = set(LETTERS.findall((text or "").lower()))
                found = {t for word in words for t in (by_word[word] if word in by_word else parts(word))}
                sums.append(bias + sum(weights[t] for t in sorted(found)))
            scores = _sigmoid(np.array(sums, float))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                                "predicted": (scores >= 0.5).astype(np.int32)})

    return map_batches(
        docs.select("doc_id", "text", held_out().alias("held_out")), run, "doc_id bigint, held_out boolean, score double, predicted int")
