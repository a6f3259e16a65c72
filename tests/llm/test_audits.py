"""Source divergence, tokenizer alignment and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratebook.llm import alignment, divergence, nearest, queries
from tests.llm.samples import ODD_TEXTS, frame, prose

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


# ----- sources --------------------------------------------------------
def audited(rows, least=3, most=200):
    """The same differences, worked out term by term in whole numbers."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (at, s), c in counts.items() if at == lang}
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        priced, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, p in priced.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in priced.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(32_768, 16), (7, 2)])
def test_sources_differ_as_counted_term_by_term(spark, tmp_path, monkeypatch, sizes):
    """Also with many buckets of terms and blocks of sources."""
    monkeypatch.setattr(divergence, "BUCKET_TERMS", sizes[0])
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sizes[1])
    rows = [(prose(i, 40) + " Ünï NAÏVE It's", "xy"[i % 2], f"s{i % 5}") for i in range(30)]
    rows += [("", "x", "empty"), (None, None, None), ("alone", "z", "one"), ("other", "z", "two"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "text string, lang string, source string, term string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.source_divergence(spark, str(tmp_path)).collect())) == audited(rows)
    assert all(rows.isEmpty() for rows in divergence.audit_sources(table.limit(0)))


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 7, 10**12, 9 * 10**14], np.int64)
    assert divergence.share(counts, 10**15 + 3).tolist() == [1 + 10**9 * (int(c) + 1) // (10**15 + 3) for c in counts]


def test_galloping_finds_every_place():
    dice = np.random.default_rng(5)
    for size, needles in ((1, 900), (50_000, 700), (3_000, 3_000), (0, 5)):
        hay, sought = (np.unique(dice.integers(0, 100_000, n)) for n in (size, needles))
        assert (divergence.gallop(hay, sought) == np.searchsorted(hay, sought)).all()


# ----- tokens ---------------------------------------------------------
def tokens(texts):
    """Tokens of both libraries with their bytes."""
    library, pieces = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    of = alignment.byte_characters()
    for text in texts:
        a = [(i, bytes(of[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids] if text else []
        names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in names]
        whole = all(b"".join(s for _, s in side) == f" {text}".encode() for side in (a, b))
        yield (a, b) if whole else ([], [])


def linked(texts):
    """Groups and links of each text, token by token."""
    documents, counts = [], Counter()
    for a, b in tokens(texts):
        groups, ends = [([], [])], [0, 0]
        a, b = a[::-1], b[::-1]
        while a or b:
            side = 0 if ends[0] <= ends[1] else 1
            i, surface = (a, b)[side].pop()
            groups[-1][side].append(i)
            ends[side] += len(surface)
            if ends[0] == ends[1]:
                groups.append(([], []))
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        documents.append((groups[:-1], links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups, links in documents:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield text, len(groups), len(links), sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links)


@pytest.mark.parametrize("part_chars", [alignment.PART_CHARS, 40])
def test_tokens_are_linked_like_the_libraries_tokens(spark, part_chars):
    """Also when every longer text is cut into many parts. The two tokenizers then end at different bytes in a part."""
    texts = [*ODD_TEXTS, "lines\nwithout\nspaces\n" * 30, prose(1, 300), prose(1, 300), " " * 90 + "x" + "\t \n" * 40]
    aligned = alignment.align(frame(spark, texts, "text string, groups string, batch string"), BYTE_LEVEL, PIECES, part_chars=part_chars)
    rows = {r.doc_id: r for r in alignment.weigh_links(aligned).collect()}
    assert len(rows) == len(texts)
    assert [(r.groups, r.n_groups, r.n_links, r.n_best, r.count_sum) for _, r in sorted(rows.items())] == list(linked(texts))
    assert alignment.weigh_links(alignment.align(frame(spark, [], "text string, groups string, batch string"), BYTE_LEVEL, PIECES)).count() == 0


def test_joining_fragments_is_associative():
    both = alignment.Tokenizers(*(open(path, "rb").read() for path in (BYTE_LEVEL, PIECES)))
    text = " some\nlines\nwithout\nspaces\nand  then some with them \t in between, naïve ones " * 3
    parts = both.parts(text, 9)
    assert "".join(p[0] for p in parts) == "".join(p[1] for p in parts) == text
    a, b, *starts = zip(*parts, strict=True)
    fragments = both.fragments(a, b, *map(np.array, starts))
    assert any(len(f.a_ends) and len(f.b_ends) and f.a_ends[-1] != f.b_ends[-1] for f in fragments)
    whole = both.fragments([text], [text], *np.zeros((2, 1), np.int64))[0]
    same = lambda x, y: all(np.array_equal(p, q) for p, q in zip(x, y, strict=True))
    assert same(reduce(alignment.join, fragments), whole)
    assert same(reduce(lambda right, left: alignment.join(left, right), fragments[::-1]), whole)
    assert same(alignment.join(alignment.NOTHING, whole), whole)


def test_alignment_digests(spark, tmp_path):
    frame(spark, ["some words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert rows[0].groups_sha256 == hashlib.sha256(next(linked(["some words"]))[0].encode()).hexdigest()
    assert tuple(rows[1]) == (1, 0, 0, 0, 0, 0, 0, "")


def test_very_long_words_and_spaces_end_soon(spark):
    texts = [" " * 300_000, "x" * 300_000, "a b" * 100_000]
    rows = alignment.align(frame(spark, texts), BYTE_LEVEL, PIECES).select("doc_id", "n_a", "n_b").collect()
    assert {r.doc_id: (r.n_a, r.n_b) for r in rows} == {i: tuple(map(len, t)) for i, t in enumerate(tokens(texts))}


# ----- vectors --------------------------------------------------------
def found_by_force(vectors, most):
    """All inner products, for rows with usable vectors."""
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    rows = [(i, np.array(v, np.float64)) for i, v in vectors if i is not None and usable(v)]
    for i, v in rows:
        if i % 20 == 0:
            near = sorted((-float(np.einsum("i,i->", v, w)), j) for j, w in rows if j != i and len(w) == len(v))
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(near[:most], 1))


@pytest.mark.parametrize("numbers", [1 << 24, 400])
def test_nearest_vectors_are_those_of_all_products(spark, monkeypatch, numbers):
    """Also in small blocks. A third of the vectors are one and the same, others nearly so or of another length."""
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", numbers)
    dice = np.random.default_rng(11)
    vectors = [(i, dice.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(150)]
    vectors += [(500 + i, [x + i * 1e-6 for x in vectors[9][1]]) for i in range(60)]
    vectors += [(600 + i, [1.0, float(i)]) for i in range(25)] + [(640, [3.0, 1.0, 2.0])]
    vectors += [(700, None), (720, []), (740, [0.0] * 8), (760, [None] * 8), (780, [float("nan")] * 8), (800, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, "kept") for i, v in vectors], "vec_id long, embedding array<float>, id string")
    exact = [(i, [None if x is None else float(np.float32(x)) for x in v] if v is not None else None) for i, v in vectors]
    found = nearest.nearest_vectors(table, "vec_id % 20 = 0", 20).collect()
    expected = sorted(found_by_force(exact, 20))
    assert [(r.query_id, r["rank"], r.id) for r in sorted(found)] == [e[:3] for e in expected]
    assert np.allclose([r.score for r in sorted(found)], [e[3] for e in expected], rtol=1e-12, atol=1e-12)
    assert nearest.nearest_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_rows_with_one_key_count_once(spark):
    rows = [(0, [1.0, 1.0]), (1, [5.0, 1.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0")
    assert [tuple(r) for r in found.select("rank", "id", F.round("score", 3)).collect()] == [(1, 1, 3.0)]
