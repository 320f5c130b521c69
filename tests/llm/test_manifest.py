"""The corpus manifest against a plain recursive one."""

from __future__ import annotations

import hashlib
import random

import pytest

from souk.llm.manifest import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, their_text string, tree string, place string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, width):
    """The root of ``nodes`` and, for each of them, the siblings on its way there as (before, after)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + width] for i in range(0, len(nodes), width)]
        for proof, i in zip(proofs, at):
            run, slot = runs[i // width], i % width
            proof.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        nodes, at = [sha(*run) for run in runs], [i // width for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("width", [2, 3, 5])
def test_equals_a_plain_tree(spark, width):
    rng = random.Random(width)
    sizes = {None: 1, "": 9, "a": 10, "é": 2, "z": 31, "Z": 27}
    rows = [(rng.choice([None, *range(40)]), source, rng.choice(["en", None]), i % 3, rng.choice(["", None, "a\nb", "é" * 2000]))
            for source, n in sizes.items() for i in range(n)]
    rows += rows[:12]  # repeated rows
    received = [(*row[:4], row[4] if i % 3 else "other") for i, row in enumerate(rows)]
    docs = spark.createDataFrame([(*a, b[4], "clash", "clash") for a, b in zip(rows, received)], SCHEMA).repartition(7)
    subroots, expected = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        group = sorted(((r[0] is not None, r[0] or 0, leaf(r), leaf(o)) for r, o in zip(rows, received) if r[1] == source))
        subroots[source] = climb([g[2] for g in group], width), group
    root, uppers = climb([found[0] for found, _ in subroots.values()], width)
    for (source, ((subroot, proofs), group)), upper in zip(subroots.items(), uppers):
        for (known, doc, own, other), proof in zip(group, proofs):
            node = other
            for before, after in proof + upper:
                node = sha(before, node, after)
            expected.append((doc if known else None, source, own, subroot, root, node, node == root))
    found = manifest(docs, {"text": "their_text"}, width).drop("steps").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert 0 < sum(r["verified"] for r in found) < len(found)


def test_steps_lead_to_the_root(spark):
    docs = spark.range(20).selectExpr("id doc_id", "'s' source", "'en' lang", "id n_chars", "repeat('x', 9000) text")
    for row in manifest(docs).collect():
        node = row["leaf"]
        for step in row["steps"]:
            node = sha(step["before"], node, step["after"])
        assert row["verified"] and node == row["root"] == row["subroot"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    assert manifest(empty).columns == ["doc_id", "source", "leaf", "subroot", "root", "steps", "folded_root", "verified"]
    assert manifest(empty).count() == 0
