"""Status posts under any move table give what applying them one by one gives."""

from __future__ import annotations

import random

from souk.plans.moves import apply_moves


def test_moves_in_circles_and_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr("souk.plans.moves.RUN", 7)
    allowed = {"open": ("held", "done"), "held": ("open",), "done": ("open", "gone")}
    draw = random.Random(3)
    start = {1: "open", 2: "held", 3: "gone", 4: None}
    posts = [(draw.choice([1, 1, 1, 2, 3, 4]), seq, draw.choice(["open", "held", "done", "gone", None, "odd"]))
             for seq in range(400) if seq % 9]
    expected = {}
    for key, seq, asked in posts:
        status, moves, _ = expected.get(key, (start[key], 0, None))
        fits = asked in allowed.get(status, ())
        expected[key] = (asked if fits else status, moves + fits, seq)
    rows = spark.createDataFrame([(k, start[k], seq, asked) for k, seq, asked in posts],
                                 "key long, start string, seq long, status string").repartition(5)
    got = {r["key"]: (r["status"], r["moves"], r["last_seq"]) for r in apply_moves(rows, ["key"], "start", allowed).collect()}
    assert got == expected
    assert apply_moves(rows.where("false"), ["key"], "start", allowed).count() == 0
