"""Word lists and word splitting against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from souk.llm.transducer import Transducer
from souk.llm.words import blocks, split_words


@pytest.mark.parametrize("size", [0, 1, 2, 300])
def test_places_in_the_list(size):
    rng = random.Random(size)
    made = {"".join(rng.choices("abß", k=rng.randint(0, 6))).encode() for _ in range(size * 3)} | ({b"x" * 20_000} if size else set())
    words = sorted(rng.sample(sorted(made), min(size, len(made))))
    asked = [*made, b"", b"zz", "日本".encode(), b"a" * 50]
    found = Transducer.from_bytes(*Transducer.of(words).to_bytes()).places(
        np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(w) for w in asked]))
    assert found.tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_equal_endings_share_nodes():
    stems = [bytes([a, b]) for a in range(97, 117) for b in range(97, 117)]
    assert len(Transducer.of(sorted(s + e for s in stems for e in (b"", b"ing", b"ings"))).final) == 7


def test_words_of_a_column():
    letters = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)
    rng = random.Random(4)
    texts = [None, "", "ab", "Cd", " ", *("".join(rng.choices("aBé .\n\0", k=rng.randint(0, 30))) for _ in range(200)), "z" * 5000]
    column = pa.array(["skipped", *texts]).slice(1)
    words, places = split_words(column, letters)
    expected = [(w.lower().encode(), i) for i, text in enumerate(texts) for w in re.findall("[A-Za-zé]+", text or "")]
    assert list(zip(words.to_pylist(), places.tolist())) == expected
    batch = pa.record_batch([column], ["text"])
    parts = list(blocks([batch, batch.slice(0, 0)], size=40))
    assert [t for part in parts for t in part["text"].to_pylist()] == texts
    assert all(len(p) == 1 or sum(len((t or "").encode()) for t in p["text"].to_pylist()) <= 40 for p in parts)
    assert split_words(pa.array([], pa.string()), letters)[0].to_pylist() == []
