"""Payments and balances in foreign currency converted into home currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.reports import complete_days

PRICE_KEY = ["source_id", "currency_code", "paid_on"]


def rate_days(paid: DataFrame, rates: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``(source_id, paid_on)``, the latest complete day on or before it as ``rate_date``; NULL if none.

    A backward as-of join over days: one row per publisher and date, however many payments or rates a day has.
    """
    asked = paid.select("source_id", F.col("paid_on").alias("day")).distinct()
    known = complete_days(rates, days.where("date_valid is not null")).select("source_id", F.col("date_valid").alias("day"))
    line = asked.withColumn("known", F.lit(None).cast("date")).unionByName(known.withColumn("known", F.col("day")))
    # Rows of one date share a frame, so a day's own bulletin counts for its payments.
    upto = Window.partitionBy("source_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("rate_date", F.max("known").over(upto)).where("known is null")
    return found.select("source_id", F.col("day").alias("paid_on"), "rate_date")


def unit_prices(asked: DataFrame, rates: DataFrame, days: DataFrame) -> DataFrame:
    """``rate_date`` and ``unit_price`` of each distinct ``(source_id, currency_code, paid_on)``.

    The price is that of exactly this currency in the publisher's latest complete bulletin on or before the day of
    payment; an older bulletin never stands in for a currency that it lacks, so ``unit_price`` is NULL then. Of several
    prices the greatest counts.
    """
    priced = rates.where("currency_ammount <> 0").groupBy("source_id", "currency_code", F.col("date_valid").alias("rate_date"))
    unit = F.col("exchange_rate_amount").cast("double") / F.col("currency_ammount")
    dated = asked.join(rate_days(asked, rates, days), ["source_id", "paid_on"])
    return dated.join(priced.agg(F.max(unit).alias("unit_price")), ["source_id", "currency_code", "rate_date"], "left")


def convert_payments(payments: DataFrame, rates: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``home_amount`` to payments of ``source_id``, ``currency_code``, ``paid_on`` and ``amount``.

    Prices are those of ``unit_prices``; without one ``home_amount`` is NULL. All payments stay, repeated ones too.
    Prices are looked up once for each publisher, currency and day, so payments are shuffled once.
    """
    prices = unit_prices(payments.select(*PRICE_KEY).distinct(), rates, days)
    converted = payments.join(prices, PRICE_KEY, "left").withColumn("home_amount", F.col("amount") * F.col("unit_price"))
    return converted.select(*payments.columns, "rate_date", "home_amount")


ACCOUNT = ["user_id", "source_id", "currency_code"]


def revalue_balances(payments: DataFrame, rates: DataFrame, days: DataFrame) -> DataFrame:
    """Each account's balance, its book value and its value in home currency on every day up to the latest payment of any.

    An account is a ``user_id`` with its publisher and currency. ``book_value`` adds up what each payment was worth on
    its own day, ``home_value`` is what the balance is worth at the day's price; each is NULL where a price lacks. Payments
    without a day or an amount are left out.

    Payments are added up by account and day before anything else, so the running sums see one row a day, however many
    payments an account has. They are priced once a day too.
    """
    paid = payments.where("paid_on is not null and amount is not null")
    moved = paid.groupBy(*ACCOUNT, "paid_on").agg(F.sum("amount").alias("amount"))
    # One row: the last day of all accounts.
    last = F.broadcast(paid.agg(F.max("paid_on").alias("last_day")))
    every_day = F.explode(F.sequence("first_day", "last_day")).alias("paid_on")
    first = moved.groupBy(*ACCOUNT).agg(F.min("paid_on").alias("first_day"))
    spine = first.crossJoin(last).select(*ACCOUNT, every_day)
    series = first.groupBy("source_id", "currency_code").agg(F.min("first_day").alias("first_day"))
    prices = unit_prices(series.crossJoin(last).select("source_id", "currency_code", every_day), rates, days)
    line = spine.join(moved, [*ACCOUNT, "paid_on"], "left").join(prices, PRICE_KEY, "left")
    upto = Window.partitionBy(*ACCOUNT).orderBy("paid_on").rowsBetween(Window.unboundedPreceding, 0)
    unpriced = F.max(F.col("amount").isNotNull() & F.col("unit_price").isNull()).over(upto)
    balance = F.sum("amount").over(upto)
    return line.select(
        "user_id",
        F.col("paid_on").alias("value_date"),
        "source_id",
        "currency_code",
        balance.alias("balance"),
        F.when(~unpriced, F.sum(F.col("amount") * F.col("unit_price")).over(upto)).alias("book_value"),
        (balance * F.col("unit_price")).alias("home_value"),
    )
