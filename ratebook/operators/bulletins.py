"""Parsing and validation of landed bulletin files, entirely with built-in Spark expressions.

A bulletin body is UTF-8 text: a header line ``DD.MM.YYYY #N`` (publication
date and serial number within the year), a caption line, then one record per
currency ``country|currency|amount|code|rate`` with a decimal comma. Lines
end in ``\\n``; one trailing ``\\r`` per line is dropped. Records start at
line 2 and stop, exclusively, at the first line whose text before its first
``|`` is empty; later lines are ignored whatever they hold.

Every file is parsed and classified row by row with higher-order array
functions (``transform``, ``exists``, ``filter``), so parsing is a narrow,
shuffle-free projection that runs in the JVM. Statuses, first to apply:

``fetch_failed``  no body, or an HTTP status outside 200-299 (or none);
``empty``         empty header, missing or empty caption, or no record;
``invalid``       bad header date or serial, a record without five fields, a
                  malformed or out-of-range number, a name over 100 characters
                  or a code over 3;
``duplicate``     a currency code listed twice;
``ok``            loadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.calendar import is_working_day, week_day
from ratebook.schemas import CODE_CHARS, NAME_MAX_CHARS

STATUS_ORDER = ["fetch_failed", "empty", "invalid", "duplicate", "ok"]
REASON_ORDER = [
    "http",
    "empty",
    "bad_header",
    "field_count",
    "bad_number",
    "out_of_range",
    "too_long",
    "repeated_code",
]

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A signed number with an optional decimal comma: 15 / 15,1 / -0,250 / ,5
DECIMAL_COMMA_PATTERN = r"^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)\z"
HEADER_DATE_PATTERN = r"(?s)^[0-9]{2}.[0-9]{2}.[0-9]{4}\z"
RATE_LIMIT = 10000
SMALLINT_MAX = 32767


def _drop_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def body_lines(body: Column) -> Column:
    """All lines of a body, one trailing carriage return dropped from each."""
    return F.transform(F.split(body, "\n", -1), _drop_trailing_cr)


def first_field_empty(line: Column) -> Column:
    return F.substring_index(line, "|", 1) == F.lit("")


def record_lines(lines: Column) -> Column:
    """Lines 2 onward up to, not including, the first line with an empty first field."""
    rest = F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(0)))
    stop = F.array_position(F.transform(rest, first_field_empty), True)
    return F.when(stop == 0, rest).otherwise(F.slice(rest, 1, F.greatest(stop - 1, F.lit(0)).cast("int")))


def header_date(line0: Column) -> Column:
    """Characters 1-10 as ``DD?MM?YYYY`` (separators unchecked) when they form a real date."""
    head = line0.substr(1, 10)
    iso = F.concat(head.substr(7, 4), F.lit("-"), head.substr(4, 2), F.lit("-"), head.substr(1, 2))
    return F.when(head.rlike(HEADER_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def header_serial(line0: Column) -> Column:
    """Characters 13 on as an integer 0-32767, else NULL."""
    text = line0.substr(F.lit(13), F.greatest(F.length(line0), F.lit(1)))
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    return F.when((value >= 0) & (value <= SMALLINT_MAX), value.cast("smallint"))


def decimal_comma(text: Column) -> Column:
    """Text of ``DECIMAL_COMMA_PATTERN`` as DECIMAL(38,3), rounded half away from zero; NULL if it has too many digits."""
    return F.translate(text, ",", ".").try_cast("decimal(38,3)")


# Record faults, by the order in which they are reported: 0 is a clean record.
RECORD_FAULTS = ["field_count", "bad_number", "out_of_range", "too_long"]


def parse_records(lines: Column) -> Column:
    """Record lines as structs: ``fault`` (0 when clean, else 1 + index in ``RECORD_FAULTS``) and typed fields.

    Spark works out such functions expression by expression, once for every use. So each step here has an array of its
    own, and the next one only refers to what it holds.
    """
    fields = F.transform(lines, lambda line: F.split(line, r"\|", -1))
    texts = F.transform(
        fields,
        lambda f: F.struct(
            (F.size(f) == 5).alias("complete"),
            F.get(f, 0).alias("country"),
            F.get(f, 1).alias("currency"),
            F.when(F.get(f, 2).rlike(INTEGER_PATTERN), F.get(f, 2)).alias("amount"),
            F.get(f, 3).alias("code"),
            F.when(F.get(f, 4).rlike(DECIMAL_COMMA_PATTERN), F.get(f, 4)).alias("rate"),
        ),
    )
    typed = F.transform(
        texts,
        lambda t: F.struct(
            t["complete"].alias("complete"),
            (t["amount"].isNotNull() & t["rate"].isNotNull()).alias("numeric"),
            t["country"].alias("country"),
            t["currency"].alias("currency"),
            t["amount"].try_cast("smallint").alias("amount"),
            t["code"].alias("code"),
            decimal_comma(t["rate"]).alias("rate"),
        ),
    )
    too_long = lambda t: (F.length(t["country"]) > NAME_MAX_CHARS) | (F.length(t["currency"]) > NAME_MAX_CHARS) | (F.length(t["code"]) > CODE_CHARS)
    return F.transform(
        typed,
        lambda t: F.struct(
            F.when(~t["complete"], F.lit(1))
            .when(~t["numeric"], F.lit(2))
            .when(t["amount"].isNull() | t["rate"].isNull() | (F.abs(t["rate"]) >= RATE_LIMIT), F.lit(3))
            .when(too_long(t), F.lit(4))
            .otherwise(F.lit(0))
            .alias("fault"),
            t["country"].alias("country_name"),
            t["currency"].alias("currency_name"),
            t["amount"].alias("currency_ammount"),
            F.rpad(t["code"], CODE_CHARS, " ").alias("currency_code"),
            t["rate"].try_cast("decimal(7,3)").alias("exchange_rate_amount"),
        ),
    )


def first_record_fault(records: Column) -> Column:
    """The earliest-listed fault kind found in any record (as in ``RECORD_FAULTS``), or NULL."""
    worst = F.aggregate(
        records,
        F.lit(99),
        lambda acc, r: F.when((r["fault"] > 0) & (r["fault"] < acc), r["fault"]).otherwise(acc),
    )
    return F.when(worst < 99, F.element_at(F.array(*[F.lit(x) for x in RECORD_FAULTS]), worst))


def _has_repeated_code(records: Column) -> Column:
    codes = F.transform(records, lambda r: r["currency_code"])
    return F.size(F.array_distinct(codes)) < F.size(codes)


def with_status(parsed: DataFrame, *statuses: str) -> DataFrame:
    """Rows of a parsed frame whose status is one of ``statuses``.

    The test is applied by a generator rather than a filter: the optimizer
    pushes filters below projections, which would inline and re-run the whole
    parse for every reference to the status inside the filter.
    """
    keep = F.when(F.col("status").isin(*statuses), F.array(F.lit(True)))
    return parsed.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def parse_bulletins(bulletins: DataFrame) -> DataFrame:
    """Every landed file with its header, parsed records, status and first rejection reason.

    Adds ``date_exchange_rate`` (header date when ``ok`` or ``duplicate``),
    ``annual_serial_number``, ``records`` (array of parsed records), ``status``,
    ``reason`` (NULL when ``ok``) and ``n_rates`` (records when ``ok``, else 0).
    """
    body = F.col("body")
    lines = body_lines(body)
    staged = bulletins.select(
        "*",
        F.when(body.isNotNull(), lines).alias("_lines"),
    ).select(
        "*",
        F.element_at(F.col("_lines"), 1).alias("_line0"),
        F.get(F.col("_lines"), 1).alias("_line1"),
        parse_records(record_lines(F.col("_lines"))).alias("records"),
    ).select(
        "*",
        header_date(F.col("_line0")).alias("_hdate"),
        header_serial(F.col("_line0")).alias("_hserial"),
    )
    staged = staged.select(
        "*",
        first_record_fault(F.col("records")).alias("_record_fault"),
        _has_repeated_code(F.col("records")).alias("_repeated"),
    )
    recs = F.col("records")
    http = F.col("http_status")
    fetch_failed = body.isNull() | http.isNull() | (http < 200) | (http > 299)
    empty = (F.col("_line0") == "") | F.col("_line1").isNull() | (F.col("_line1") == "") | (F.size(recs) == 0)
    bad_header = F.col("_hdate").isNull() | F.col("_hserial").isNull()
    record_fault = F.col("_record_fault")
    reason = (
        F.when(fetch_failed, "http")
        .when(empty, "empty")
        .when(bad_header, "bad_header")
        .when(record_fault.isNotNull(), record_fault)
        .when(F.col("_repeated"), "repeated_code")
    )
    status = (
        F.when(reason.isNull(), "ok")
        .when(reason == "http", "fetch_failed")
        .when(reason == "empty", "empty")
        .when(reason == "repeated_code", "duplicate")
        .otherwise("invalid")
    )
    classified = staged.withColumn("reason", reason).withColumn("status", status)
    readable = F.col("status").isin("ok", "duplicate")
    return classified.select(
        *bulletins.columns,
        F.col("_line0").alias("header"),
        F.when(readable, F.col("_hdate")).alias("date_exchange_rate"),
        F.col("_hdate").alias("header_date"),
        F.col("_hserial").alias("annual_serial_number"),
        "records",
        "status",
        "reason",
        F.when(F.col("status") == "ok", F.size(recs)).otherwise(F.lit(0)).cast("int").alias("n_rates"),
    )


def validate_landing(bulletins: DataFrame) -> DataFrame:
    """Status, publication date and record count of every landed file, loading nothing."""
    return parse_bulletins(bulletins).select(
        "file_id", "source_id", "date_valid", "status", "date_exchange_rate", "n_rates"
    )


def bulletin_lines(bulletins: DataFrame) -> DataFrame:
    """Header, caption and record lines of every body (up to the stop line), numbered from 0."""
    lines = body_lines(F.col("body"))
    kept = F.concat(F.slice(lines, 1, 2), record_lines(lines))
    return bulletins.where(F.col("body").isNotNull()).select(
        "file_id", "source_id", "date_valid", F.posexplode(kept).alias("line_no", "line")
    )


def bulletin_headers(bulletins: DataFrame) -> DataFrame:
    """Publication date and serial read from the header line of every body with a non-empty header."""
    line0 = F.element_at(body_lines(F.col("body")), 1)
    with_header = bulletins.where(F.col("body").isNotNull()).select(
        "file_id", "source_id", "date_valid", line0.alias("_line0")
    )
    return with_header.where(F.col("_line0") != "").select(
        "file_id",
        "source_id",
        "date_valid",
        header_date(F.col("_line0")).alias("date_exchange_rate"),
        header_serial(F.col("_line0")).alias("annual_serial_number"),
    )


RATE_FIELDS = ["country_name", "currency_name", "currency_ammount", "currency_code", "exchange_rate_amount"]


def rates_of(parsed: DataFrame) -> DataFrame:
    """Typed rate rows of the ``ok`` files of a parsed frame, stamped with the requested date.

    The status test sits inside the generator rather than in a filter, so the
    optimizer cannot push it below the parse and evaluate the parse twice.
    """
    ok_records = F.when(F.col("status") == "ok", F.col("records"))
    exploded = parsed.select("file_id", "source_id", "date_valid", F.explode(ok_records).alias("r"))
    return exploded.select("file_id", "source_id", "date_valid", *[F.col(f"r.{c}").alias(c) for c in RATE_FIELDS])


def bulletin_rates(bulletins: DataFrame) -> DataFrame:
    return rates_of(parse_bulletins(bulletins))


def bulletin_rejects(bulletins: DataFrame) -> DataFrame:
    """Every file that cannot load, with its status and the first reason found."""
    parsed = with_status(parse_bulletins(bulletins), *[x for x in STATUS_ORDER if x != "ok"])
    return parsed.select("file_id", "source_id", "date_valid", "status", "reason")


def day_info_of(parsed: DataFrame) -> DataFrame:
    """The day row each ``ok`` file would store."""
    ok = with_status(parsed, "ok")
    d = F.col("date_valid")
    working = is_working_day(d)
    return ok.select(
        "file_id",
        "source_id",
        "date_valid",
        "date_exchange_rate",
        "annual_serial_number",
        week_day(d).alias("week_day"),
        working.alias("working_day"),
        (working & (F.col("date_exchange_rate") != d)).alias("correction_needed"),
    )


def day_info(bulletins: DataFrame) -> DataFrame:
    return day_info_of(parse_bulletins(bulletins))


def arrival_order() -> Window:
    """Files of one publisher and requested day, in arrival order (ties by path)."""
    return Window.partitionBy("source_id", "date_valid").orderBy("landed_at", "file_path")


def landed_file_choice(bulletins: DataFrame) -> DataFrame:
    """Per publisher and requested day: files landed, ``ok`` files, and the first ``ok`` file."""
    parsed = parse_bulletins(bulletins).select("file_id", "source_id", "date_valid", "landed_at", "file_path", "status")
    ok = F.col("status") == "ok"
    first = F.min(F.when(ok, F.struct("landed_at", "file_path", "file_id")))
    grouped = parsed.groupBy("source_id", "date_valid").agg(
        first.alias("_first"), F.count(F.lit(1)).cast("int").alias("n_files"), F.count_if(ok).cast("int").alias("n_ok")
    )
    return grouped.select("source_id", "date_valid", F.col("_first.file_id").alias("file_id"), "n_files", "n_ok")


def duplicate_deliveries(bulletins: DataFrame) -> DataFrame:
    """Publisher days delivered more than once, and whether the (non-NULL) bodies differ byte for byte.

    Keys with several files are found first on the key columns alone; only
    their bodies are then shuffled for the distinct count.
    """
    key = ["source_id", "date_valid"]
    repeated = (
        bulletins.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*key)
    )
    files = bulletins.join(repeated, key, "left_semi")
    grouped = files.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.count_distinct(F.col("body")).cast("int").alias("n_bodies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return grouped.select(
        *key, "n_files", "n_bodies", (F.col("n_bodies") > 1).alias("bodies_differ"), "first_landed", "last_landed"
    )


def reject_reason_summary(bulletins: DataFrame) -> DataFrame:
    """Rejected files per publisher, month of the requested date and reason."""
    rejects = bulletin_rejects(bulletins)
    return rejects.groupBy("source_id", F.trunc("date_valid", "month").alias("month"), "reason").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("date_valid").alias("n_days")
    )


def reject_duplicates(bulletins: DataFrame, stored_days: DataFrame) -> DataFrame:
    return load_verdicts(parse_bulletins(bulletins), stored_days)


def load_verdicts(parsed: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Load verdict of each ``ok`` or ``duplicate`` file: first write wins.

    ``repeated_code`` (a code twice in the file), ``already_loaded`` (the day is
    stored), ``later_copy`` (an ``ok`` file for the day landed earlier), else
    ``accepted``; at most one file per publisher and day is accepted.
    """
    key = ["source_id", "date_valid"]
    parsed = with_status(parsed, "ok", "duplicate")
    ok = F.col("status") == "ok"
    # Rank among ok files only: a duplicate-status file is never an earlier copy.
    ranked = parsed.withColumn(
        "_ok_rank",
        F.when(ok, F.row_number().over(Window.partitionBy(*key, ok.alias("_ok")).orderBy("landed_at", "file_path"))),
    )
    stored = stored_days.where(F.col("date_valid").isNotNull()).select(*key).distinct().withColumn("_stored", F.lit(True))
    # Stored days take about a byte each on disk, from which Spark would take millions of them for small enough to broadcast.
    joined = ranked.join(stored.hint("merge"), key, "left")
    verdict = (
        F.when(~ok, "repeated_code")
        .when(F.col("_stored").isNotNull(), "already_loaded")
        .when(F.col("_ok_rank") > 1, "later_copy")
        .otherwise("accepted")
    )
    return joined.select("file_id", "source_id", "date_valid", verdict.alias("verdict"))
