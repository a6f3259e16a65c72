"""Weekly averages per publisher and currency, and the relations they are built from.

Pairs are the inner join of stored rates and stored day facts on
``(source_id, date_valid)``; every matching pair counts, so repeated rows on
either side repeat the pair. Each publisher's weeks are anchored on its first
loaded Monday: rates before it are ignored, so the first group starts on a
Monday.

Two week keys are supported:

* ``calendar`` (default): the Monday-to-Sunday calendar week of ``date_valid``;
* ``month_offset``: day of month minus the stored weekday, with no month or
  year in it, kept so that reports built on it can be reproduced; it splits a
  week at a month end and merges weeks of different months that share it.

Plan shape: the anchor is a per-publisher aggregate of the day table; it is
joined to the day table (one row per publisher-day, so no publisher can skew
it) and trims it *before* the large join with the rates. The day table grows
with the number of publishers, so it is not broadcast for weekly averages: a
sort-merge join can spill. The rates of a currency's week
are brought into one row before that join (``rates_by_week``), since single
rates are many times more to shuffle and sort, and so are the days of a week
(``days_by_week``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.dates import week_start
from ratebook.functions.numbers import rounded_mean, thousandths

WEEK_MODES = ("calendar", "month_offset")
KEYS = ["source_id", "date_valid"]


def mondays(days: DataFrame) -> DataFrame:
    """Stored days whose stored weekday is 0 (Monday); repeats and NULL dates kept."""
    return days.where(F.col("week_day") == 0)


def first_mondays(days: DataFrame) -> DataFrame:
    """One row per publisher in ``days``: its least non-NULL Monday, NULL if it has none."""
    monday = F.when((F.col("week_day") == 0) & F.col("date_valid").isNotNull(), F.col("date_valid"))
    return days.groupBy("source_id").agg(F.min(monday).alias("first_monday"))


def attach_week_anchor(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Every rate row plus its publisher's first Monday (NULL when there is none)."""
    return rates.join(first_mondays(days), "source_id", "left").select(
        *schemas.RATE_COLUMNS, "first_monday"
    )


def trim_leading_week(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Rate rows dated on or after their publisher's first Monday."""
    anchored = rates.join(first_mondays(days).where(F.col("first_monday").isNotNull()), "source_id")
    return anchored.where(F.col("date_valid") >= F.col("first_monday")).select(*schemas.RATE_COLUMNS)


def join_day_facts(rates: DataFrame, day_facts: DataFrame) -> DataFrame:
    """Inner equi-join of rate rows to day rows on ``(source_id, date_valid)``."""
    return rates.join(day_facts, KEYS)


def rates_with_calendar(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Rate columns of each pair, then the day's stored weekday and working-day flag."""
    day_facts = days.select(*KEYS, "week_day", "working_day")
    return rates.join(day_facts, KEYS).select(*schemas.RATE_COLUMNS, "week_day", "working_day")


def daily_detail(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Daily detail mart: every pair, rate columns then the day facts except the publication date."""
    day_facts = days.select(*KEYS, "annual_serial_number", "week_day", "working_day", "correction_needed")
    return rates.join(day_facts, KEYS).select(
        *schemas.RATE_COLUMNS, "annual_serial_number", "week_day", "working_day", "correction_needed"
    )


def anchored_days(days: DataFrame) -> DataFrame:
    """Day rows dated on or after their publisher's first Monday."""
    anchor = first_mondays(days).where(F.col("first_monday").isNotNull())
    return (
        days.join(anchor, "source_id")
        .where(F.col("date_valid") >= F.col("first_monday"))
        .select(*KEYS, "week_day", "working_day", "correction_needed")
    )


def anchored_pairs(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Pairs dated on or after their publisher's first Monday, with all day facts."""
    return join_day_facts(rates, anchored_days(days))


def week_key(mode: str) -> Column:
    if mode == "calendar":
        return week_start(F.col("date_valid"))
    if mode == "month_offset":
        return F.dayofmonth("date_valid") - F.col("week_day")
    raise ValueError(f"week_mode must be one of {WEEK_MODES}, got {mode!r}")


GROUP_COLUMNS = ["source_id", "week_key", "country_name", "currency_name", "currency_code"]


#: What a group's averages come from. Sums of different days of a group add up.
ADDED_UP = {
    "start_date": F.min,
    "end_date": F.max,
    "currency_ammount": F.max,
    "total": F.sum,
    "n_rates": F.sum,
    "working_total": F.sum,
    "n_working": F.sum,
}


#: Rates that a task adds up by week at once, so that its memory does not grow with the files it reads.
RATES_AT_ONCE = 500_000


def _add_up_weeks(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up each weekday's rates (``milli``) for equal ``names`` and weeks. All is defined in here, so that executors need only pyarrow."""
    at_once = RATES_AT_ONCE

    def arrays(columns: list[pa.ChunkedArray]) -> pa.Array:
        """One array of seven values for each row."""
        n = len(columns[0])
        by_column = pa.concat_arrays([chunk for column in columns for chunk in column.chunks])
        places = np.arange(7 * n).reshape(7, n).T.ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, 7 * n + 1, 7), pa.int32()), by_column.take(pa.array(places)))

    def added_up(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rates = pa.Table.from_batches(batches)
        dates = rates["date_valid"].cast(pa.int32()).to_numpy()
        # Dates count from a Thursday.
        weekday = (dates + 3) % 7
        rates = rates.append_column("week", pa.array(dates - weekday).cast(pa.date32()))
        for day in range(7):
            rates = rates.append_column(f"day_{day}", pc.if_else(pa.array(weekday == day), rates["milli"], None))
        sums = rates.group_by([*names, "week"], use_threads=False).aggregate([(f"day_{day}", f) for f in ("sum", "count") for day in range(7)])
        totals = arrays([sums[f"day_{day}_sum"] for day in range(7)])
        counts = arrays([sums[f"day_{day}_count"] for day in range(7)]).cast(pa.list_(pa.int32()))
        yield from pa.table([*[sums[c] for c in (*names, "week")], totals, counts], [*names, "week", "totals", "counts"]).to_batches()

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= at_once:
                yield from added_up(held)
                held, n = [], 0
        if n:
            yield from added_up(held)

    return portions


def partitions(rows: DataFrame) -> int:
    """How many partitions the session's shuffles have."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rates_by_week(rates: DataFrame) -> DataFrame:
    """The sum (``totals``) and number (``counts``) of each weekday's rates, for a calendar week of a publisher's currency and unit.

    A week's rates are stored near one another, so tasks add most of them up in portions of bounded size before anything
    is shuffled. A week may come in several rows, whose sums add up. The unit seldom changes, so it is a key: one for
    each weekday would make every row a third longer.
    """
    names = ["source_id", "country_name", "currency_name", "currency_code", "currency_ammount"]
    dated = rates.where(F.col("date_valid").isNotNull())
    single = dated.select(*names, "date_valid", thousandths(F.col("exchange_rate_amount")).alias("milli"))
    kinds = ", ".join(f"{c} {kind}" for c, kind in single.dtypes if c in names)
    # Flat arrays take far fewer bytes in the join's shuffle than a structure for each day.
    by_week = single.mapInArrow(_add_up_weeks(names), f"{kinds}, week date, totals array<bigint>, counts array<int>")
    # With their number given, Spark does not merge partitions. It would do so by their compressed size, a sixth or less
    # of what joining and adding up takes in memory, and the merged ones would spill.
    return by_week.repartition(partitions(rates), "source_id", "week")


def days_by_week(days: DataFrame, mode: str, quoted: str) -> DataFrame:
    """The days of each week group that show rates of one calendar week (``week``), in one row.

    For each weekday of the dates in ``quoted``: how many days show its rates (``shown``), how many of them are working
    days (``working``), and the first and last of them.
    """
    keys = {"source_id": F.col("source_id"), "week": week_start(F.col(quoted)), "week_key": week_key(mode)}
    facts = {
        "shown": lambda on: F.count_if(on),
        "working": lambda on: F.count_if(on & F.col("working_day")),
        "first": lambda on: F.min(F.when(on, F.col("date_valid"))),
        "last": lambda on: F.max(F.when(on, F.col("date_valid"))),
    }
    by_day = [F.array(*[fact(F.weekday(quoted) == day) for day in range(7)]).alias(name) for name, fact in facts.items()]
    return days.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(*by_day)


def week_sums(rates: DataFrame, days: DataFrame, mode: str = "calendar", quoted: str = "date_valid") -> DataFrame:
    """Dates, unit, and the sums (in thousandths) and counts of all and of working days' rates for each week group.

    ``days`` are the day facts to pair with rates. Each day counts the rates of the date in its column ``quoted``.
    """
    # Days take few bytes on disk, from which Spark would take millions of them for small enough to broadcast.
    pairs = rates_by_week(rates).join(days_by_week(days, mode, quoted).hint("merge"), ["source_id", "week"])
    # The join has dealt the pairs out by this week, so groups of the same weeks need no other shuffle.
    key = F.col("week") if (mode, quoted) == ("calendar", "date_valid") else F.col("week_key")
    quotes = [F.get("counts", F.lit(day)) for day in range(7)]
    dates = lambda name: [F.when(n > 0, F.get(name, F.lit(day))) for day, n in enumerate(quotes)]
    times = lambda values, name: sum((F.coalesce(F.get(values, F.lit(day)), F.lit(0)) * F.get(name, F.lit(day)) for day in range(7)), F.lit(0))
    pairs = pairs.select(
        *[c for c in GROUP_COLUMNS if c != "week_key"],
        key.alias("week_key"),
        F.least(*dates("first")).alias("start_date"),
        F.greatest(*dates("last")).alias("end_date"),
        "currency_ammount",
        times("totals", "shown").alias("total"),
        times("counts", "shown").alias("n_rates"),
        times("totals", "working").alias("working_total"),
        times("counts", "working").alias("n_working"),
    )
    return add_up(pairs.where("n_rates > 0"))


def add_up(sums: DataFrame) -> DataFrame:
    """One row for each week group out of several, such as ``week_sums`` over different days."""
    return sums.groupBy(*GROUP_COLUMNS).agg(*[f(c).alias(c) for c, f in ADDED_UP.items()])


def averages(sums: DataFrame) -> DataFrame:
    """The weekly columns in order; the week key is not among them, only the first and last dates present."""
    return sums.select(
        "source_id",
        "start_date",
        "end_date",
        "country_name",
        "currency_name",
        "currency_ammount",
        "currency_code",
        rounded_mean(F.col("total"), F.col("n_rates")).alias("exchange_rate_average_all_days"),
        rounded_mean(F.col("working_total"), F.col("n_working")).alias("exchange_rate_average_working_days"),
    )


def weekly_rates(rates: DataFrame, days: DataFrame, mode: str = "calendar") -> DataFrame:
    """Weekly core table: both averages per publisher, week, names and code."""
    return averages(week_sums(rates, anchored_days(days), mode))


def week_label(start: Column, end: Column) -> Column:
    return F.concat_ws("_", F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd"))


def to_mart(weekly: DataFrame) -> DataFrame:
    """Prepend the ``start_end`` label to a weekly table."""
    return weekly.select(
        "source_id",
        week_label(F.col("start_date"), F.col("end_date")).alias("week_desc"),
        *schemas.WEEKLY_COLUMNS[1:],
    )


def weekly_mart(rates: DataFrame, days: DataFrame, mode: str = "calendar") -> DataFrame:
    """Flagship weekly mart: the weekly table labelled with the dates each row covers."""
    return to_mart(weekly_rates(rates, days, mode))


def require_working_average(weekly: DataFrame) -> DataFrame:
    """Fail the job on any group without a working-day pair, like an unguarded division would."""
    avg = F.col("exchange_rate_average_working_days")
    message = F.concat(
        F.lit("division by zero: no working day in weekly group of source "),
        F.col("source_id").cast("string"),
        F.lit(" starting "),
        F.col("start_date").cast("string"),
    )
    # A predicate rather than a column, so that no action (a count included) can prune the check away.
    return weekly.where(F.when(avg.isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def weekly_mart_strict(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Month-offset weekly mart that raises instead of returning a NULL working-day average."""
    return require_working_average(weekly_mart(rates, days, "month_offset"))


def weekly_ordered(weekly: DataFrame) -> DataFrame:
    """Reporting order: first date, country, code, then currency name and publisher (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "country_name", "currency_code", "currency_name", "source_id")]
    # As in ``rates_by_week``, merged partitions would not fit in memory when they are sorted.
    return weekly.repartitionByRange(partitions(weekly), *order).sortWithinPartitions(*order)


def week_drill_through(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Each anchored pair with the label of the weekly mart row that averages it.

    The label needs the group's first and last dates, taken with window
    aggregates over the group so that the pairs are shuffled once.
    """
    pairs = anchored_pairs(rates, days).withColumn("week_key", week_key("calendar"))
    group = Window.partitionBy(*GROUP_COLUMNS)
    labelled = pairs.withColumn(
        "week_desc", week_label(F.min("date_valid").over(group), F.max("date_valid").over(group))
    )
    return labelled.select(
        "source_id",
        "week_desc",
        "date_valid",
        "country_name",
        "currency_name",
        "currency_code",
        "currency_ammount",
        "exchange_rate_amount",
        "week_day",
        "working_day",
        "correction_needed",
    )
