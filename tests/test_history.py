"""Loads of whole histories go on after a stop, and the versions of rates follow every delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.compare import diff
from ratebook.operators.quality import suspect_rates
from ratebook.operators.versions import rate_versions
from ratebook.plans import history, loads
from ratebook.plans.store import Store
from ratebook.sources import tables
from tests.conftest import spark_rows
from tests.helpers import assert_matches_sql

CASES = [(history.load_history, history.LOAD_HISTORY_SQL), (history.rate_versions, history.RATE_VERSIONS_SQL)]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_with_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def bulletins(spark, *files):
    """Files made up for the test: requested day of 2024, arrival in hours, and the rates of some codes."""
    rows = []
    for i, (day, hour, rates) in enumerate(files):
        date = dt.date.fromisoformat(f"2024-{day}")
        lines = [f"{date:%d.%m.%Y} #1", "country|currency|amount|code|rate", *[f"Land|coin|1|{c}|{r}" for c, r in rates.items()]]
        landed = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
        rows.append((i, 1, date, f"file-{i}", landed, 200, "\n".join(lines) + "\n"))
    return spark.createDataFrame(rows, schemas.BULLETINS)


def test_a_stopped_history_goes_on_with_the_months_left(spark, small_dir, monkeypatch):
    sources, files = tables.sources(spark, small_dir), tables.bulletins(spark, small_dir).where("date_valid >= '2024-01-01'")
    whole = Store.fresh(spark, "test-whole", base_dir=small_dir)
    expected = spark_rows(history.run_history(whole, sources, files))
    store, load, asked = Store.fresh(spark, "test-stopped", base_dir=small_dir), loads.load_requested, []

    def stopping(store, requested, *args, **options):
        asked.append(requested.agg(F.min("date_valid")).first()[0])
        if len(asked) == 2:
            raise InterruptedError
        return load(store, requested, *args, **options)

    monkeypatch.setattr(loads, "load_requested", stopping)
    with pytest.raises(InterruptedError):
        history.run_history(store, sources, files, months_at_once=5)
    assert not diff(spark_rows(history.run_history(store, sources, files, months_at_once=5)), expected)
    # The second step was begun again, the first was not.
    assert len(asked) == len(set(asked)) + 1 and asked[1] == asked[2]
    for one, other in ((store.rates(), whole.rates()), (store.days(), whole.days())):
        assert not diff(spark_rows(one), spark_rows(other))
    # A run after a finished one begins anew.
    history.run_history(store, sources, files.limit(0))
    assert store.days().isEmpty() and store.rates().isEmpty()


def test_versions_follow_deliveries(spark):
    files = [("01-02", 0, {"AAA": "1,5", "BBB": "2"}), ("01-02", 1, {"AAA": "1,5"}), ("01-02", 2, {"AAA": "1,6", "BBB": "2"}), ("01-02", 3, {"AAA": "1,6", "BBB": "2"})]
    found = rate_versions(bulletins(spark, *files)).orderBy("currency_code", "known_from").collect()
    hours = lambda t: None if t is None else int((t.timestamp() - dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc).timestamp()) / 3600)
    assert [(r.currency_code, r.exchange_rate_amount, hours(r.known_from), hours(r.known_to)) for r in found] == [
        ("AAA", Decimal("1.500"), 0, 2),
        ("AAA", Decimal("1.600"), 2, None),
        ("BBB", Decimal("2.000"), 0, 1),
        ("BBB", Decimal("2.000"), 2, None),
    ]


def test_late_files_update_the_versions_of_their_days_only(spark):
    store = Store.fresh(spark, "test-versions")
    files = bulletins(spark, ("01-02", 0, {"AAA": "1"}), ("01-03", 5, {"AAA": "2"}), ("02-01", 6, {"AAA": "3"}), ("01-03", 4, {"AAA": "7"}), ("03-01", 7, {"AAA": "4"}))
    history.build_versions(store, files.where("file_id < 3"))
    names = lambda: {r.month: r.name for r in store.model("rate_versions").select("month", F.col("_metadata.file_name").alias("name")).collect()}
    before = names()
    updated = history.update_versions(store, files, files.where("file_id >= 3"))
    assert not diff(spark_rows(updated), spark_rows(history.build_versions(Store.fresh(spark, "test-anew"), files)))
    assert names()[202402] == before[202402] and names()[202401] != before[202401]


def test_misprints_are_suspect(spark):
    start = dt.date(2024, 1, 1)
    rate = lambda day, amount, price, code="AAA": (1, start + dt.timedelta(days=day), "Land", "coin", amount, code, Decimal(price))
    rows = [rate(0, 1, "10"), rate(1, 1, "11"), rate(2, 100, "1000"), rate(3, 1, "1"), rate(4, 1, "10"), rate(5, 1, "11.001"), rate(30, 1, "99"), rate(3, 1, "1", "BBB")]
    found = suspect_rates(spark.createDataFrame(rows, schemas.RATES)).orderBy("date_valid").collect()
    assert [((r.date_valid - start).days, r.usual_rate) for r in found] == [(3, 10.0), (5, 10.0)]
