"""Load commands: the dates each asks for, and the stored days that replaying them in order yields.

A command is ``init`` (reload the three months before the day it ran) or
``increment`` (load one date, by default the day it ran). Replaying commands
in time order is computed set-wise rather than one command at a time, using
two facts about the rules:

* only a publisher's last ``init`` matters, since each replaces everything;
* a command sees the files landed by its time, so the file it loads for a day
  is always that day's first ``ok`` file overall, provided that file had
  landed; and with first write wins, a day ends up loaded by the earliest
  command that could load it.

So a day is loaded by the last ``init`` if its first ``ok`` file landed by
then, else by any later ``increment`` for it that ran after that file landed,
unless the day was already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.dates import parse_iso_date_strict, utc_date, window_dates
from ratebook.operators import bulletins as B

DAY_KEY = ["source_id", "date_valid"]


def resolve_load_requests(requests: DataFrame) -> DataFrame:
    """One row per command and date it asks for; an unparsable increment date gives one NULL date."""
    day = utc_date(F.col("requested_at"))
    arg = F.col("date_arg")
    increment_date = F.when(arg.isNull(), day).otherwise(parse_iso_date_strict(arg))
    dates = (
        F.when(F.col("command") == "init", window_dates(day))
        .when(F.col("command") == "increment", F.array(increment_date))
        .otherwise(F.array(F.lit(None).cast("date")))
    )
    return requests.select(
        "request_id", "source_id", "command", "requested_at", F.explode(dates).alias("date_valid")
    )


def replay_load_requests(
    requests: DataFrame, bulletins: DataFrame, rates: DataFrame, days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Final stored rates and days after replaying every command against the landed files."""
    parsed = B.parse_bulletins(bulletins)
    ok = B.with_status(parsed, "ok")
    first_ok = ok.groupBy(*DAY_KEY).agg(F.min(F.struct("landed_at", "file_path", "file_id")).alias("f")).select(
        *DAY_KEY, F.col("f.landed_at").alias("f_landed"), F.col("f.file_id").alias("file_id")
    )
    order = F.struct("requested_at", "request_id")
    last_init = (
        requests.where(F.col("command") == "init")
        .groupBy("source_id")
        .agg(F.max(order).alias("li"))
        .select("source_id", F.col("li.requested_at").alias("init_at"), F.col("li.request_id").alias("init_id"))
    )
    init_window = last_init.select(
        "source_id", "init_at", F.explode(window_dates(utc_date(F.col("init_at")))).alias("date_valid")
    )
    init_loaded = init_window.join(first_ok, DAY_KEY).where(F.col("f_landed") <= F.col("init_at"))
    init_loaded = init_loaded.select(*DAY_KEY, "file_id")

    resolved = resolve_load_requests(requests).where(
        (F.col("command") == "increment") & F.col("date_valid").isNotNull()
    )
    after_init = resolved.join(last_init, "source_id", "left").where(
        F.col("init_at").isNull()
        | (F.struct("requested_at", "request_id") > F.struct(F.col("init_at"), F.col("init_id")))
    )
    inc_ok = (
        after_init.join(first_ok, DAY_KEY)
        .where(F.col("requested_at") >= F.col("f_landed"))
        .select(*DAY_KEY, "file_id")
        .distinct()
    )
    reset_sources = last_init.select("source_id")
    kept_days = days.join(reset_sources, "source_id", "left_anti")
    kept_rates = rates.join(reset_sources, "source_id", "left_anti")
    base_keys = kept_days.where(F.col("date_valid").isNotNull()).select(*DAY_KEY).unionByName(
        init_loaded.select(*DAY_KEY)
    )
    inc_loaded = inc_ok.join(base_keys, DAY_KEY, "left_anti")
    loaded_files = init_loaded.select("file_id").unionByName(inc_loaded.select("file_id"))
    # Only the chosen files are parsed again, for the rows they store.
    picked = B.parse_bulletins(bulletins.join(loaded_files, "file_id", "left_semi"))
    final_rates = kept_rates.select(*schemas.RATE_COLUMNS).unionByName(B.rates_of(picked).select(*schemas.RATE_COLUMNS))
    final_days = kept_days.select(*schemas.DAY_COLUMNS).unionByName(B.day_info_of(picked).select(*schemas.DAY_COLUMNS))
    return final_rates, final_days


def days_with_rate_counts(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Every day row with ``n_rates``, the number of rate rows of its publisher and date."""
    counts = rates.where(F.col("date_valid").isNotNull()).groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("n_rates"))
    joined = days.join(counts, DAY_KEY, "left")
    return joined.select(*schemas.DAY_COLUMNS, F.coalesce("n_rates", F.lit(0)).alias("n_rates"))
