"""The corpus jobs over small tables written for the test, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import re
import time

import pytest

from ratebook.llm import chunks, personal_data, queries
from tests.llm.samples import ODD_TEXTS, prose

COLUMNS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Invented personal data and notices.
MARKED = [
    "a.b@c-d.org, x@y, 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 call +1 (555) 010-9999 or +12",
    "card 4539 1488 0343 6467, 4539-1488-0343-6467 0 and 4539 1488 0343 6468\n0000000000000",
    "CC-BY; all rights reserved. General  Public License: all rights\nreserved accby cc by",
]
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def tables(spark, folder, **rows) -> str:
    """A folder with all tables, empty but for the given ones."""
    for name, columns in COLUMNS.items():
        spark.createDataFrame(rows.get(name, []), columns).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def documents(texts):
    return [(7 * i % 101 + (i << 55), t, "en", "web", 0) for i, t in enumerate(texts)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_personal(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_edited_fingerprints(spark, tmp_path):
    rows = documents([*ODD_TEXTS, prose(1, 400), prose(1, 400), prose(2, 300)])
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, tables(spark, tmp_path, documents=rows)).collect()}
    ordered = sorted(((key, text or "") for key, text, *_ in rows), reverse=True)
    prints = {key: chunks.fingerprints([text])[0] for key, text in ordered}
    assert len(found) == len(ordered)
    for (key, text), (after, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        edited_print = chunks.fingerprints([edited])[0]
        expected = (len(text), digest(edited), prints[key], edited_print, chunks.share(prints[key], edited_print), chunks.share(prints[key], prints[after]))
        assert tuple(found[key])[1:] == expected


def test_personal_data_of_fixed_form(spark, tmp_path):
    texts = [*ODD_TEXTS, *MARKED]
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, tables(spark, tmp_path, documents=documents(texts))).collect()}
    for key, text, *_ in documents(texts):
        spans = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PERSONAL.items()) for m in re.finditer(p, text or "") if is_personal(kind, m[0])]
        counts = tuple(sum(s[2] == kind for s in spans) for kind in PERSONAL)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert tuple(found[key])[1:6] == (*counts, digest(",".join(listed)))
        assert set(listed) <= set(found[key].spans.split(","))


def test_long_runs_are_read_in_little_time():
    start = time.monotonic()
    for text in ("1" * 1_000_000, "1.2.3." * 150_000, "+1" * 300_000, "a@" * 300_000):
        personal_data.masked(text)
    assert time.monotonic() - start < 30


def test_license_phrases(spark, tmp_path):
    texts = [*ODD_TEXTS, *MARKED, "a bad license", "use it license free", "the MIT Licence"]
    found = {r.doc_id: r for r in queries.license_labels(spark, tables(spark, tmp_path, documents=documents(texts))).collect()}
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for key, text, *_ in documents(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(found[key])[1:6] == expected
    assert [found[key].labels for key, *_ in documents(texts)[-3:]] == ["", "", "mit"]


def test_ordinary_addresses_are_allowed(spark, tmp_path):
    hosts = [prose(i, 2).replace(" ", ".") + ".example.com" for i in range(60)]
    pages = [(i, f"http://{h}/en/{i}") for i, h in enumerate(hosts)] + [(100 + i, f"http://{h}/de/{i}") for i, h in enumerate(hosts)]
    pages += [(200 + i, f"http://casino-{i % 5}.example.com/en/{i}") for i in range(20)]
    found = {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, tables(spark, tmp_path, pages=pages)).collect()}
    assert all(found[i] == ("example.com/de/", "block") for i in range(100, 160))
    assert sum(found[i] == (None, "allow") for i in range(60)) >= 57
    assert all(found[i] == (None, "block") for i in range(200, 220))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("empty"))
