"""Toxicity, benchmark copies, personal data, licenses and addresses on made-up rows."""

from __future__ import annotations

import re

import pytest

from ratebook.llm import benchmarks, licenses, personal_data, queries, urls
from tests.llm.samples import ODD_TEXTS, frame, prose


def labelled(spark, n=80):
    """Every fourth text holds invented insults."""
    rows = [(i, prose(i, 80) + (f" grumbel{'aeiou'[i % 5]} wurzt{'aeiou'[i % 3]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, 0), (n + 1, "", None)], "doc_id long, text string, toxic int")


def test_whole_and_edited_benchmark_copies_are_found(spark):
    items = spark.createDataFrame([(i, prose(1000 + i, 40)) for i in range(30)] + [(98, ""), (99, None)], "item_id long, text string")
    copy = prose(1003, 40)
    words = copy.split()
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words) if i % 13)
    texts = [*ODD_TEXTS, prose(1, 50) + " " + copy, changed + " " + prose(2, 50), prose(3, 500)]
    found = benchmarks.find_items(frame(spark, texts), items).orderBy("doc_id").collect()
    n = len(ODD_TEXTS)
    assert [(r.doc_id, r.item_id) for r in found] == [(n, 3), (n + 1, 3)]
    assert (found[0].likeness, found[0].first_word, found[0].last_word) == (1.0, 50, 89)


def test_long_parts_of_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(i, prose(1000 + i, 400)) for i in range(5)], "item_id long, text string")
    words = prose(1003, 400).split()
    texts = [prose(1, 60) + " " + " ".join(words[100:250]) + " " + prose(2, 60), " ".join(words[370:395]), prose(3, 500), " ".join(words[:6])]
    found = benchmarks.find_items(frame(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.likeness, r.first_word, r.last_word) for r in found] == [(0, 3, 1.0, 60, 209), (1, 3, 1.0, 0, 24)]


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


@pytest.mark.parametrize("text", ["a@b@c.d e@f.g@h.i", "@@a@b.c", "x@y.z.@q.w", "a@b", "@", "ab.c@d.e.f-g!"])
def test_emails_are_the_leftmost_matches(text):
    assert [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)] == list(personal_data.emails(text))


def test_personal_data_is_found_and_masked(spark):
    # Invented numbers: the card passes its checksum, the secret opens nothing.
    text = "mail a.b@example.com from 10.0.0.1 or 999.1.1.1\ncard 4539 1488 0343 6467 call +1 (555) 010-9999\n" + 'token = "0123456789abcdef0123456789abcdef01234567" in 1998'
    assert personal_data.masked(text).splitlines() == ["mail [email] from [ip] or 999.1.1.1", "card [card] call [phone]", 'token = "[secret]" in 1998']
    rows = personal_data.find_personal_data(frame(spark, [*ODD_TEXTS, text])).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in rows[:-1]] == [[]] * len(ODD_TEXTS)
    assert [s.kind for s in rows[-1].spans] == ["email", "ip", "card", "phone", "secret"]
    assert personal_data.mask_personal_data(frame(spark, [None, "x"])).orderBy("doc_id").first().text is None


def test_sequence_model_labels_lines_it_has_not_seen():
    lines = {'key = "fedcba98765432100123456789abcdef" ok': ["secret"], "phone 555-0177 now": ["phone"], "in 2003 we saw 14 of 20": []}
    for line, kinds in lines.items():
        assert [personal_data.KINDS[k] for _, k, _ in personal_data.from_context([line])[0]] == kinds


def test_spelled_out_emails_are_masked_without_digits_in_their_line():
    # Invented addresses.
    text = "in 1998\nmail me at jane dot doe at example dot com please\nwe looked at the dot at noon\ncontact sales at example dot net today"
    masked = ["in 1998", "mail me at [email] please", "we looked at the dot at noon", "contact [email] today"]
    assert personal_data.masked(text).splitlines() == masked


def test_lines_taken_as_plain_have_no_labels():
    model = personal_data.trained()
    lines = [prose(i, 12).split() + tail.split() for i in range(40) for tail in ("", "at x dot org", "phone 555-0177", "key at 7", "dot")]
    skipped, model_moved = model.decode(lines), model.most_moved
    try:
        model.most_moved = 1e9
        decoded = model.decode(lines)
    finally:
        model.most_moved = model_moved
    assert [None if x is None else x.tolist() for x in skipped] == [None if x is None else x.tolist() for x in decoded]
    assert any(x is not None for x in skipped)


def test_license_notices_with_wrong_letters(spark):
    texts = [*ODD_TEXTS, "(CC-BY) GNU Genral Public  Licence; all rights\nreserved, ALL RIGHTS RESERVED", "ccc by"]
    rows = licenses.find_notices(frame(spark, texts)).orderBy("doc_id").collect()
    assert all(not r.notices for r in [*rows[:-2], rows[-1]])
    assert [(n.label, n.first_word, n.errors) for n in rows[-2].notices] == [("cc-by", 0, 0), ("gpl", 3, 2), ("reserved", 6, 0), ("reserved", 9, 0)]
    assert rows[-2].n_words == 12


def test_addresses_follow_the_longest_rule_then_the_models(spark):
    rules = [urls.Rule("net", "/", False), urls.Rule("example.net", "/en/", True)]
    addresses = [None, "no scheme", "http://A.Example.NET/en/1?q#f", "http://example.net/de/", "http://net", "x://notnet/", "http://a.net/x\ny"]
    addresses += [f"http://{w}.example.net/en/{i}" for i, w in enumerate(["alpha", "beta", "gamma"] * 20)]
    addresses += [f"http://casino-{i}.example.net/win" for i in range(60)] + ["http://casino-7.example.com/win", "http://beta.example.com/en/5"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    rows = urls.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:7]] == [
        ("", "", None),
        ("", "", None),
        ("a.example.net", "/en/1", "example.net/en/"),
        ("example.net", "/de/", "net/"),
        ("net", "", None),
        ("notnet", "/", None),
        ("a.net", "/x\ny", "net/"),
    ]
    assert [r.verdict for r in rows[-2:]] == ["block", "allow"]


def test_unwanted_words_count_in_the_registered_domain(spark):
    names = ["alpha", "beta", "gamma", "delta"]
    addresses = [f"http://{n}-{i}.org/fr/{i}" for i in range(40) for n in names] + [f"http://best-casino{i}.com/en/{i}" for i in range(60)]
    # "cas1no" is no unwanted word, but reads like one.
    addresses += ["http://best-cas1no.com/en/1", "http://alpha-beta.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    rows = urls.judge_urls(pages, [urls.Rule("org", "/fr/", True)]).orderBy("page_id").collect()
    assert {r.verdict for r in rows[160:220]} == {"block"}
    assert rows[-2].verdict == "block" and rows[-2].lean < rows[-1].lean


def test_benchmark_copies_equal_a_comparison_of_all_pairs(spark):
    # Every third text holds an item with some of its words changed; keys and rows repeat, and one item stands twice.
    items = [(i, prose(2000 + i, 20 + i)) for i in range(25)] + [(77, prose(2003, 23)), (78, "solo"), (None, prose(2030, 20))]
    texts = [prose(i, 60) for i in range(40)] + ["solo", "Solo!", "solo part", prose(2030, 20)]
    for i in range(0, 40, 3):
        words = prose(2000 + i % 25, 20 + i % 25).split()
        texts[i] += " " + " ".join("changed" if k % 7 == i % 7 else w for k, w in enumerate(words)) + " " + prose(90 + i, 30)
    expected = []
    for at, text in enumerate(texts):
        for key, item in items:
            words, whole = benchmarks.numbers_of(text), benchmarks.numbers_of(item)
            score = benchmarks.align(whole, words)[0]
            if score / len(whole) >= 0.5 and (len(whole) >= benchmarks.RUN or len(words) == len(whole)):
                expected.append((at, key, round(score / len(whole), 6)))
    rows = frame(spark, texts + texts[:4])
    found = benchmarks.find_items(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected += [(at + len(texts), *rest) for at, *rest in expected if at < 4]
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(((r.doc_id, r.item_id, round(r.likeness, 6)) for r in found), key=order) == sorted(expected, key=order)
    left = benchmarks.without_copies(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == rows.columns and {r.doc_id for r in left.collect()} == set(range(len(texts) + 4)) - {at for at, *_ in expected}
