"""Bulletin parsing and validation jobs agree with their DuckDB statements, and golden cases hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ratebook import schemas
from ratebook.operators import bulletins as B


GOOD = "05.01.2024 #4\nzeme|mena|mnozstvi|kod|kurz\nAustralie|dolar|1|AUD|15,100\nEMU|euro|1|EUR|24,650\nJaponsko|jen|100|JPY|15,550\n"
AT = dt.datetime(2024, 1, 5, 15, 0)


def frame(spark, bodies, status=200):
    rows = [
        (i, 1, dt.date(2024, 1, 5), f"landing/{i}.txt", AT + dt.timedelta(minutes=i), status, body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.BULLETINS)


def statuses(spark, bodies, status=200):
    rows = B.parse_bulletins(frame(spark, bodies, status)).orderBy("file_id").collect()
    return [(r.status, r.reason) for r in rows]


def test_good_body_variants_load(spark):
    crlf = GOOD.replace("\n", "\r\n")
    no_final_newline = GOOD.rstrip("\n")
    junk_after_blank = GOOD + "\nnot|a|record\n|||\n"
    assert statuses(spark, [GOOD, crlf, no_final_newline, junk_after_blank]) == [("ok", None)] * 4


def test_stop_line_ends_records(spark):
    body = "05.01.2024 #4\ncaption\nAustralie|dolar|1|AUD|15,100\n|starts with a pipe\nJunk|x|y\n"
    rates = B.bulletin_rates(frame(spark, [body])).collect()
    assert [r.currency_code for r in rates] == ["AUD"]


@pytest.mark.parametrize(
    "body,expected",
    [
        ("", ("empty", "empty")),
        ("05.01.2024 #4", ("empty", "empty")),
        ("05.01.2024 #4\n\nAustralie|dolar|1|AUD|15,100\n", ("empty", "empty")),
        ("05.01.2024 #4\ncaption\n", ("empty", "empty")),
        ("31.02.2024 #4\ncaption\nA|b|1|AUD|1,000\n", ("invalid", "bad_header")),
        ("05.01.2024 #x\ncaption\nA|b|1|AUD|1,000\n", ("invalid", "bad_header")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD\n", ("invalid", "field_count")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD|1,0|x\n", ("invalid", "field_count")),
        ("05.01.2024 #4\ncaption\nA|b|1.5|AUD|1,000\n", ("invalid", "bad_number")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD|abc\n", ("invalid", "bad_number")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD|NaN\n", ("invalid", "bad_number")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD|10000,000\n", ("invalid", "out_of_range")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD|9999,9996\n", ("invalid", "out_of_range")),
        ("05.01.2024 #4\ncaption\nA|b|40000|AUD|1,000\n", ("invalid", "out_of_range")),
        ("05.01.2024 #4\ncaption\nA|b|1|ABCD|1,000\n", ("invalid", "too_long")),
        ("05.01.2024 #4\ncaption\n" + "A" * 101 + "|b|1|AUD|1,000\n", ("invalid", "too_long")),
        ("05.01.2024 #4\ncaption\nA|b|1|AUD|1,000\nB|c|1|AUD|2,000\n", ("duplicate", "repeated_code")),
        ("<html><body>Service unavailable</body></html>", ("empty", "empty")),
    ],
)
def test_rejections(spark, body, expected):
    assert statuses(spark, [body]) == [expected]


def test_http_failures(spark):
    assert statuses(spark, [GOOD], status=503) == [("fetch_failed", "http")]
    assert statuses(spark, [None]) == [("fetch_failed", "http")]


def test_rate_rounding_and_padding(spark):
    body = "05.01.2024 #4\ncaption\nA|b|1|AU|22,4705\nB|c|1|BBB|-0,0005\nC|d|1|CCC|7\n"
    rows = {r.currency_code: r for r in B.bulletin_rates(frame(spark, [body])).collect()}
    assert rows["AU "].exchange_rate_amount == Decimal("22.471")
    assert rows["BBB"].exchange_rate_amount == Decimal("-0.001")
    assert rows["CCC"].exchange_rate_amount == Decimal("7.000")


def test_day_info_flags(spark):
    # Saturday served Friday's bulletin is not a correction; Monday served Friday's is.
    rows = [
        (1, 1, dt.date(2024, 1, 6), "a", AT, 200, GOOD),
        (2, 1, dt.date(2024, 1, 8), "b", AT, 200, GOOD),
        (3, 1, dt.date(2024, 1, 5), "c", AT, 200, GOOD),
    ]
    info = {r.file_id: r for r in B.day_info(spark.createDataFrame(rows, schemas.BULLETINS)).collect()}
    assert (info[1].week_day, info[1].working_day, info[1].correction_needed) == (5, False, False)
    assert (info[2].week_day, info[2].working_day, info[2].correction_needed) == (0, True, True)
    assert (info[3].week_day, info[3].working_day, info[3].correction_needed) == (4, True, False)
    assert info[1].annual_serial_number == 4


def test_bulletins_read_from_their_addresses_ask_only_for_what_is_needed(spark, tmp_path):
    from ratebook.sources import fetch

    asked = tmp_path / "asked"
    asked.mkdir()

    def answer(url):
        # Each request leaves a file; every address fails the first time.
        tries = len(list(asked.glob(f"{url}-*"))) + 1
        (asked / f"{url}-{tries}").touch()
        return {"good": (200, GOOD), "empty": (200, ""), "gone": (404, "no such page"), "down": (None, None)}[url] if tries > 1 else (503, "busy")

    requests = [(1, 5, "good"), (1, 6, "gone"), (2, 5, "empty"), (2, 6, "down"), (3, 5, None)]
    urls = spark.createDataFrame([(s, dt.date(2024, 1, d), url) for s, d, url in requests], "source_id long, date_valid date, url string")
    read = fetch.read_bulletins(urls, answer)
    assert read.select("source_id").count() == 5 and not list(asked.iterdir())
    assert [tuple(r) for r in read.where("source_id = 1 and date_valid = date'2024-01-05'").collect()] == [(1, dt.date(2024, 1, 5), GOOD)]
    assert {p.name for p in asked.iterdir()} == {"good-1", "good-2"}
    assert {(r.source_id, r.date_valid.day): r.body for r in read.collect()} == {(1, 5): GOOD, (1, 6): None, (2, 5): "", (2, 6): None, (3, 5): None}
