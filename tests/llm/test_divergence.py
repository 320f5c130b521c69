"""Source divergence against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from souk.llm.divergence import source_divergence


def plain(rows, least, top):
    texts, held, counts = [], defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        texts.append((lang, source, words))
        held[lang].update(set(words))
    kept = {lang: {w for w, n in found.items() if n >= least} for lang, found in held.items()}
    for lang, source, words in texts:
        words = [w for w in words if w in kept[lang]]
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    result = []
    share = {g: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept[g[0]])) for t in kept[g[0]]} for g, c in counts.items()}
    for (lang, source), p in share.items():
        if source is None:
            continue
        pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in p), other) for (of, other), q in share.items() if of == lang and other not in (None, source)]
        q = share[lang, None]
        terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
            result += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("range_terms", [3, 1 << 16])
def test_equals_plain_counting(spark, range_terms):
    rng = random.Random(range_terms)
    words = ["The", "the", "Éa", "éa", "日本", "x1y", "don't", "zz", "a", "B", "b", "rare", "\U0001f600", "ﬀ", "z" * 3000]
    langs = [None, "", "en", "de", "lonely"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(langs[:4]), rng.choice([None, "", "s1", "s2", "é"])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("once upon", "lonely", "one"), ("twice", "lonely", "two"), *rows[:5]]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, source string, term string, place int")
    found = sorted(map(tuple, source_divergence(docs.repartition(5), 3, 4, range_terms).collect()))
    assert found == plain(rows, 3, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
