"""Corrections, repairs, compaction, the daily run and payments on small tables made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.compare import diff
from ratebook.operators import payments
from ratebook.plans import loads, merge
from ratebook.plans.store import Store
from ratebook.sources import tables
from tests.conftest import spark_rows


def day(n: int) -> dt.date:
    """Days of April 2024; the 1st is a Monday (and a holiday)."""
    return dt.date(2024, 4, n)


def rate(n, code="EUR", price="25.000", source=1, unit=1):
    return (source, n and day(n), "EMU", "euro", unit, code, Decimal(price))


def info(n, serial=60, source=1):
    return (source, n and day(n), day(n or 1), serial, n and day(n).weekday(), True, False)


def store_of(spark, rates, days) -> Store:
    store = Store.fresh(spark, "test-repairs")
    store.append(spark.createDataFrame(rates, schemas.RATES), spark.createDataFrame(days, schemas.DAYS))
    return store


def body(n, price, serial=60):
    return f"{day(n):%d.%m.%Y} #{serial}\ncountry|currency|amount|code|rate\nEMU|euro|1|EUR|{price}\n"


def landed(spark, *files):
    rows = [(i, 1, day(n), f"f{i}", dt.datetime(2024, 5, 1, i), 200, text) for i, (n, text) in enumerate(files)]
    return spark.createDataFrame(rows, schemas.BULLETINS)


def test_kept_rows_are_not_shuffled_when_days_are_replaced(spark):
    store = store_of(spark, [rate(n) for n in range(1, 29)], [info(n) for n in range(1, 29)])
    # Each file of the kept rates becomes one, whose rows keep their order; a shuffle would bring all into one file.
    kept = store.rates().repartitionByRange(4, "date_valid"), store.days()
    store.append(spark.createDataFrame([rate(30)], schemas.RATES), spark.createDataFrame([info(30)], schemas.DAYS), "replace", kept=kept)
    files = store.rates().groupBy(F.input_file_name()).agg(F.min("date_valid").alias("first"), F.max("date_valid").alias("last"))
    spans = sorted((r.first, r.last) for r in files.select("first", "last").collect())
    assert len(spans) == 5 and all(one[1] < other[0] for one, other in zip(spans, spans[1:]))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_changes_no_row_and_leaves_fewer_files(spark):
    store = store_of(spark, [rate(1), rate(1)], [info(1)])
    for n in (2, 3, 4):
        store.append(spark.createDataFrame([rate(n)], schemas.RATES), spark.createDataFrame([info(n)], schemas.DAYS))
    files_read = lambda: store.rates().select(F.input_file_name()).distinct().count()
    before = spark_rows(store.rates()), spark_rows(store.days()), files_read()
    loads.compact(store)
    assert not diff(spark_rows(store.rates()), before[0]) and not diff(spark_rows(store.days()), before[1])
    assert files_read() < before[2]
    again = loads.load_requested(store, store.days().select("source_id", "date_valid"), landed(spark, (2, body(2, "9,000"))))
    assert again.where("status = 'duplicate'").count() == 1 and again.where("status = 'loaded'").isEmpty()


def test_daily_run_loads_what_it_fetched(spark):
    store = store_of(spark, [rate(2)], [info(2)])
    serve = lambda text: "data:text/plain;base64," + base64.b64encode(text.encode()).decode()
    answers = {2: serve(body(2, "9,000")), 3: serve(body(3, "25,500")), 4: "data:", 5: serve(""), 6: serve(body(6, "abc"))}
    urls = spark.createDataFrame([(1, day(n), url) for n, url in answers.items()], "source_id long, date_valid date, url string")
    expected = [(1, day(n), s, int(s == "loaded")) for n, s in zip(answers, ("duplicate", "loaded", "fetch_failed", "empty", "invalid"), strict=True)]
    assert not diff(spark_rows(loads.run_fetch_and_load(store, urls)), expected)
    assert not diff(spark_rows(spark.table("stage_rates").drop("year")), [rate(2), rate(3, price="25.500")])
    assert loads.run_fetch_and_load(store, urls).where("status = 'loaded'").isEmpty()


def test_payments_take_the_latest_complete_bulletin(spark):
    rates = [rate(2), rate(2, price="26.000"), rate(2, "USD", "2300.000", unit=100), rate(4), rate(4, "USD", "1.000", unit=0), rate(5)]
    paid = [(1, 1, "EUR", day(1), 2.0), (2, 1, "EUR", day(3), 2.0), (2, 1, "EUR", day(3), 2.0), (3, 1, "USD", day(2), 10.0), (4, 1, "USD", day(6), 10.0), (5, 9, "EUR", day(6), 1.0)]
    made = spark.createDataFrame(paid, "event_id long, source_id long, currency_code string, paid_on date, amount double")
    got = payments.convert_payments(made, spark.createDataFrame(rates, schemas.RATES), spark.createDataFrame([info(2), info(4)], schemas.DAYS))
    results = [(None, None), (day(2), 52.0), (day(2), 52.0), (day(2), 230.0), (day(4), None), (None, None)]
    assert not diff(spark_rows(got), [(*p, *r) for p, r in zip(paid, results, strict=True)])


def test_balances_are_valued_every_day(spark):
    rates = [rate(2, price="20.000"), rate(4, price="30.000"), rate(5, "USD", "9.000")]
    paid = [(7, 1, "EUR", day(2), 2.0), (7, 1, "EUR", day(2), 1.0), (7, 1, "EUR", day(4), -1.0), (8, 1, "EUR", day(1), 5.0), (8, 1, "EUR", day(5), 1.0), (9, 1, "EUR", None, 1.0)]
    made = spark.createDataFrame(paid, "user_id long, source_id long, currency_code string, paid_on date, amount double")
    got = payments.revalue_balances(made, spark.createDataFrame(rates, schemas.RATES), spark.createDataFrame([info(2), info(4), info(5)], schemas.DAYS))
    # The bulletin of the 5th lacks the euro. Account 8 paid before the first bulletin, so its book value stays unknown.
    first = [(2, 3.0, 60.0, 60.0), (3, 3.0, 60.0, 60.0), (4, 2.0, 30.0, 60.0), (5, 2.0, 30.0, None)]
    second = [(1, 5.0, None, None), (2, 5.0, None, 100.0), (3, 5.0, None, 100.0), (4, 5.0, None, 150.0), (5, 6.0, None, None)]
    expected = [(user, day(n), 1, "EUR", *values) for user, rows in ((7, first), (8, second)) for n, *values in rows]
    assert not diff(spark_rows(got), expected)
