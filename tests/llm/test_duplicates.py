"""Near-duplicate documents and vectors, against brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash

from souk.functions.components import connected_components
from souk.llm.simhash import fingerprint, keep_one_of_each, linked_fingerprints, near_duplicates, posting_positions
from souk.llm.vectors import near_duplicate_vectors

DOCS = "doc_id bigint, text string, component_id string"


def _smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(1, 60)]
    links = spark.createDataFrame(chain + star + star + [(7, 7), (900, 901)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 1 for i in [*range(2, 60), 500]}, 901: 900}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprint_counts_bits_of_shingles_with_repeats():
    words = "One two  THREE\tfour one two three".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert fingerprint("One two  THREE\tfour one two three") % (1 << 64) == expected
    assert fingerprint("a B") % (1 << 64) == xxhash.xxh64_intdigest("a b", seed=42)
    assert fingerprint(None) == fingerprint(" \n ") == 0


def test_every_pair_within_the_limit_shares_a_posting_list():
    from itertools import combinations
    for bits in range(8):
        sets = posting_positions(bits)
        assert all(any(set(s).isdisjoint(changed) for s in sets) for changed in combinations(range(8), bits))


def test_linked_fingerprints_equal_brute_force(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(4):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {(r["a"], r["b"]) for r in linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_near_duplicates_with_odd_rows(spark):
    rng = random.Random(1)
    long = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(3)]
    texts = [*long, *(t + " z" for t in long), long[0], None, "", " ", "one word", "one word"]
    rows = [(50 - i, t, "clash") for i, t in enumerate(texts)] + [(None, long[1], None), (50, long[0], "clash")]
    docs = spark.createDataFrame(rows, DOCS)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {i: fingerprint(t) % (1 << 64) for i, t, _ in rows if i is not None}
    label = _smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for row in found:
        if row["doc_id"] is not None:
            assert (int(row["fingerprint"], 16), row["component_id"]) == (prints[row["doc_id"]], label[row["doc_id"]])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = [(1000 - i, (centres[i % 12] + rng.normal(0, 0.05 + 0.01 * (i % 4), 16)).astype("float32").tolist(), i % 2) for i in range(120)]
    rows += [(2000, rows[0][1], 0), (2001, rows[0][1], 0), (3000, None, 1), (3001, [0.0] * 16, 1), (3002, rows[0][1], None),
             (3003, [float("nan")] * 16, 1), (3004, [1.0, None], 1), (3005, [1.0, 2.0], 1), (3006, [2.0, 4.0], 1), (3007, [], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    odd = {3000, 3001, 3002, 3003, 3004, 3007}
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows if i not in odd}
    label = {i: l for i, _, l in rows}

    def linked(a, b):
        return (a != b and a in units and b in units and label[a] == label[b] and len(units[a]) == len(units[b])
                and units[a] @ units[b] >= 0.98)

    ids = [i for i, _, _ in rows]
    reach = _smallest_reachable(ids, linked)
    expected = {(i, sum(linked(i, j) for j in ids), reach[i], reach[i] == i) for i in ids}
    assert {tuple(r) for r in near_duplicate_vectors(table).collect()} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_lone_pairs_in_a_large_crowded_label(spark):
    rng = np.random.default_rng(6)
    size, pairs, dims = 100_000, 2000, 48
    units = rng.standard_normal((size, dims)) * np.sqrt(0.3 / dims)
    units[:, 0] += np.sqrt(0.7)  # a mean cosine of 0.7
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = rng.standard_normal((pairs, dims))
    aside -= (aside * units[:pairs]).sum(axis=1, keepdims=True) * units[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partners = 0.9801 * units[:pairs] + np.sqrt(1 - 0.9801 ** 2) * aside
    rows = pd.DataFrame({"vec_id": np.arange(size + pairs), "embedding": [*np.concatenate([units, partners]).astype("float32")], "label": 1})
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = near_duplicate_vectors(table).where("n_links > 0").toPandas().set_index("vec_id")
    tied = found["component_id"].reindex(np.arange(size, size + pairs)) == np.arange(pairs)
    assert tied.mean() >= 0.997
    assert len(found) == 2 * tied.sum()


def test_no_link_is_lost_where_passes_miss_pairs(spark):
    rng = np.random.default_rng(8)
    units = rng.standard_normal((3000, 24))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = rng.standard_normal((400, 24))
    aside -= (aside * units[:400]).sum(axis=1, keepdims=True) * units[:400]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    every = np.concatenate([units, 0.981 * units[:400] + np.sqrt(1 - 0.981 ** 2) * aside]).astype("float32")
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(3400), "embedding": [*every], "label": 1}),
                                  "vec_id bigint, embedding array<float>, label int")
    found = near_duplicate_vectors(table, missed=1.0, window=1).where("n_links > 0").toPandas().set_index("vec_id")["component_id"]
    assert found.to_dict() == {i: i % 3000 for i in [*range(400), *range(3000, 3400)]}
