"""Near copies, repeated strings, fingerprints and neighbours against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import chunks, neighbours, repeats, simhash
from ratebook.llm.components import connected
from tests.llm.samples import ODD_TEXTS, frame, prose


def components(n, pairs):
    group = list(range(n))
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def edited(text, at):
    words = text.split()
    words[at % len(words)] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("block", [50_000, 4])
def test_near_duplicates_are_grouped_like_all_pairs(spark, monkeypatch, block):
    """Also when every key counts as crowded, so that its fingerprints meet in pairs of blocks."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    base = [prose(1, 400), prose(2, 60)]
    texts = [*ODD_TEXTS, *base, *(edited(b, 7 * i) for b in base for i in range(40)), base[0]]
    prints = [simhash.simhash(t or "", 4) for t in texts]
    near = [(a, b) for a, b in combinations(range(len(texts)), 2) if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4]
    rows = simhash.group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.component for r in rows} == dict(enumerate(components(len(texts), near)))
    assert prints[:3] == [0, 0, 0]


def test_chain_keys_find_every_near_pair():
    dice = np.random.default_rng(3)
    masks = simhash.chain_keys(4)
    assert len(masks) == 35
    for _ in range(2000):
        differing = sum(1 << int(b) for b in dice.choice(64, dice.integers(0, 5), replace=False))
        held = [s for s, mask in masks if not differing & mask]
        assert any(all((differing & int(m)).bit_count() <= most for m, most in simhash.chain_budgets(4, s)) for s in held)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.vertex: r.root for r in found} == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((int(gone.sum()), runs, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return out


@pytest.mark.parametrize(("block", "shard"), [(10_000, 2 << 20), (3, 2000)])
def test_repeated_strings_are_removed_like_all_pairs(spark, monkeypatch, block, shard):
    """Also when stretches of one anchor are spread over blocks and over shards that are merged by search."""
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    passage = prose(5, 60)
    texts = [*ODD_TEXTS, *(f"{prose(10 + i, 40)} {passage} {prose(90 + i, 30)}" for i in range(25)), prose(10, 45), prose(10, 45)]
    texts += [passage[: 199 + i] for i in range(3)]
    rows = repeats.remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == without_repeats(texts, 200)


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(b"banana bandana banana", np.uint8)
    text = data.tobytes()
    order = repeats.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = repeats.common_prefixes(data, order, np.array([0, 7]), 5)
    for before, at in zip(order, order[1:], strict=False):
        same = next((k for k in range(5) if text[at + k : at + k + 1] != text[before + k : before + k + 1] or at + k >= len(text)), 5)
        assert shared[at] == same


def test_fingerprints_survive_shifts():
    text = prose(8, 500)
    one, moved, other = chunks.fingerprints([text, "new start " + text, prose(9, 500)])
    assert chunks.share(one, moved) > 0.9
    assert chunks.share(one, other) < 0.05
    assert chunks.share(one, one) == 1 and chunks.share("", one) == chunks.share(one, "") == 0 and chunks.share("", "") == 1
    assert chunks.fingerprints([text, "", text])[2] == one


def test_each_row_finds_the_next_in_falling_order(spark):
    keys = [*range(0, 300, 3), 7, 7, None]
    rows = spark.createDataFrame([(k, f"{k}-{i}") for i, k in enumerate(keys)], "k long, v string").repartition(5)
    dealt, window, kept = neighbours.in_falling_order(rows, "k", tie="v")
    found = {r.v: r.next for r in dealt.withColumn("next", F.lead("v").over(window)).where(kept).collect()}
    ordered = [v for _, v in sorted(((-(1 << 63) if k is None else k), f"{k}-{i}") for i, k in enumerate(keys))]
    ordered = sorted(ordered, key=lambda v: -(-(1 << 63) if v.startswith("None") else int(v.split("-")[0])))
    assert found == dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))


def test_every_row_of_very_large_keys_finds_the_next(spark):
    keys = [2**62 + 7 * i for i in range(500)]
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string")
    dealt, window, kept = neighbours.in_falling_order(rows, "doc_id", tie="text")
    found = {r.doc_id: r.next for r in dealt.withColumn("next", F.lead("doc_id").over(window)).where(kept).collect()}
    assert found == dict(zip(keys, [keys[-1], *keys[:-1]], strict=True))
