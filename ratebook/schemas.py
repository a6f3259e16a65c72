"""Declared schemas of every stored and produced table.

Column names follow the published layout of the rate tables, including the
historical spelling ``currency_ammount``.
"""

from pyspark.sql import types as T

RATES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("currency_name", T.StringType()),
        T.StructField("currency_ammount", T.ShortType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("exchange_rate_amount", T.DecimalType(7, 3)),
    ]
)

DAYS = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("date_exchange_rate", T.DateType()),
        T.StructField("annual_serial_number", T.ShortType()),
        T.StructField("week_day", T.ShortType()),
        T.StructField("working_day", T.BooleanType()),
        T.StructField("correction_needed", T.BooleanType()),
    ]
)

SOURCES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("url_template", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BULLETINS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.ShortType()),
        T.StructField("body", T.StringType()),
    ]
)

LOAD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("command", T.StringType()),
        T.StructField("date_arg", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rates", T.IntegerType()),
    ]
)

WEEKLY = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("currency_name", T.StringType()),
        T.StructField("currency_ammount", T.ShortType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("exchange_rate_average_all_days", T.DecimalType(7, 3)),
        T.StructField("exchange_rate_average_working_days", T.DecimalType(7, 3)),
    ]
)

#: The weekly mart as it is stored: what the averages come from, by the month of each week's Monday (``week_key``).
STORED_MART = T.StructType(
    [
        WEEKLY["source_id"],
        T.StructField("week_key", T.DateType()),
        *[WEEKLY[c] for c in ("country_name", "currency_name", "currency_code", "start_date", "end_date", "currency_ammount")],
        *[T.StructField(c, T.LongType()) for c in ("total", "n_rates", "working_total", "n_working")],
        T.StructField("month", T.IntegerType()),
    ]
)

TABLES = {
    "fx_rates": RATES,
    "fx_days": DAYS,
    "rate_sources": SOURCES,
    "rate_bulletins": BULLETINS,
    "load_requests": LOAD_REQUESTS,
}

RATE_COLUMNS = RATES.fieldNames()
DAY_COLUMNS = DAYS.fieldNames()
WEEKLY_COLUMNS = WEEKLY.fieldNames()
WEEKLY_MART_COLUMNS = ["source_id", "week_desc"] + WEEKLY_COLUMNS[1:]

# Longest allowed name and code, as declared by the stored tables.
NAME_MAX_CHARS = 100
CODE_CHARS = 3
