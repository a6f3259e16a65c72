"""Shared fragments of the DuckDB statements that state what the mart jobs return.

The statements run over views named like the stored tables and are used by the
tests to check the Spark jobs. Averages use integer thousandths and round half
away from zero, exactly as the Spark jobs do.
"""

# Each publisher's first loaded Monday.
ANCHOR_CTE = """anchor AS (
    SELECT source_id, min(date_valid) FILTER (WHERE week_day = 0) AS first_monday
    FROM fx_days GROUP BY source_id
)"""

# Rates joined to day facts, trimmed to dates on or after the publisher's first Monday.
ANCHORED_PAIRS_CTE = """pairs AS (
    SELECT r.*, d.week_day, d.working_day, d.correction_needed
    FROM fx_rates r
    JOIN fx_days d ON r.source_id = d.source_id AND r.date_valid = d.date_valid
    JOIN anchor a ON a.source_id = r.source_id
    WHERE r.date_valid >= a.first_monday
)"""

CALENDAR_WEEK = "CAST(date_trunc('week', date_valid) AS DATE)"
MONTH_OFFSET_WEEK = "(day(date_valid) - week_day)"


def weekly_groups_cte(week_expr: str) -> str:
    """Weekly groups with sums of thousandths and counts, keyed by ``week_expr``."""
    return f"""g AS (
    SELECT source_id, {week_expr} AS wk, country_name, currency_name, currency_code,
        min(date_valid) AS start_date, max(date_valid) AS end_date,
        max(currency_ammount) AS currency_ammount,
        CAST(sum(CAST(exchange_rate_amount * 1000 AS BIGINT)) AS BIGINT) AS s_all,
        count(*) AS n_all,
        CAST(sum(CASE WHEN working_day THEN CAST(exchange_rate_amount * 1000 AS BIGINT) ELSE 0 END) AS BIGINT) AS s_work,
        count(*) FILTER (WHERE working_day) AS n_work
    FROM pairs
    GROUP BY source_id, {week_expr}, country_name, currency_name, currency_code
)"""


def rounded_mean_sql(s: str, n: str) -> str:
    """DECIMAL(7,3) mean of ``n`` values summing to ``s`` thousandths, half away from zero."""
    q = f"((2 * abs({s}) + {n}) // (2 * {n}))"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DECIMAL(18,0))"
        f" * 0.001 AS DECIMAL(7,3)) END"
    )


WEEKLY_SELECT = f"""source_id, start_date, end_date, country_name, currency_name,
    CAST(currency_ammount AS SMALLINT) AS currency_ammount, currency_code,
    {rounded_mean_sql('s_all', 'n_all')} AS exchange_rate_average_all_days,
    {rounded_mean_sql('s_work', 'n_work')} AS exchange_rate_average_working_days"""

WEEK_DESC = "strftime(start_date, '%Y-%m-%d') || '_' || strftime(end_date, '%Y-%m-%d')"

WEEKLY_MART_SELECT = f"""source_id, {WEEK_DESC} AS week_desc, start_date, end_date, country_name, currency_name,
    CAST(currency_ammount AS SMALLINT) AS currency_ammount, currency_code,
    {rounded_mean_sql('s_all', 'n_all')} AS exchange_rate_average_all_days,
    {rounded_mean_sql('s_work', 'n_work')} AS exchange_rate_average_working_days"""


def weekly_sql(week_expr: str, select: str) -> str:
    return f"""WITH {ANCHOR_CTE},
{ANCHORED_PAIRS_CTE},
{weekly_groups_cte(week_expr)}
SELECT {select} FROM g"""


def easter_sql(y: str) -> str:
    """DuckDB expression for Gregorian Easter Sunday of integer year ``y`` (Meeus/Jones/Butcher)."""
    a, b, c = f"({y} % 19)", f"({y} // 100)", f"({y} % 100)"
    d, e = f"({b} // 4)", f"({b} % 4)"
    f = f"(({b} + 8) // 25)"
    g = f"(({b} - {f} + 1) // 3)"
    h = f"((19 * {a} + {b} - {d} - {g} + 15) % 30)"
    i, k = f"({c} // 4)", f"({c} % 4)"
    el = f"((32 + 2 * {e} + 2 * {i} - {h} - {k}) % 7)"
    m = f"(({a} + 11 * {h} + 22 * {el}) // 451)"
    n = f"({h} + {el} - 7 * {m} + 114)"
    return f"make_date({y}, {n} // 31, {n} % 31 + 1)"


# Fixed-date public holidays as month * 100 + day.
FIXED_HOLIDAY_CODES = "(101, 501, 508, 705, 706, 928, 1028, 1117, 1224, 1225, 1226)"


def working_day_sql(d: str) -> str:
    """DuckDB expression: ``d`` is Monday-Friday and not a public holiday."""
    easter = easter_sql(f"CAST(year({d}) AS INTEGER)")
    holiday = (
        f"(month({d}) * 100 + day({d}) IN {FIXED_HOLIDAY_CODES}"
        f" OR {d} = CAST({easter} + INTERVAL 1 DAY AS DATE)"
        f" OR (year({d}) >= 2016 AND {d} = CAST({easter} - INTERVAL 2 DAY AS DATE)))"
    )
    return f"(isodow({d}) <= 5 AND NOT {holiday})"


def week_day_sql(d: str) -> str:
    return f"CAST(isodow({d}) - 1 AS SMALLINT)"


# Carry-forward of whole bulletins: every spine day with the latest publication day on or before it.
CARRIED_DAYS_CTE = """spans AS (
    SELECT source_id, min(date_valid) AS lo, max(date_valid) AS hi
    FROM fx_days WHERE date_valid IS NOT NULL GROUP BY source_id
), spine AS (
    SELECT source_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_valid FROM spans
), pub AS (
    SELECT DISTINCT source_id, date_valid FROM fx_days
    WHERE date_valid IS NOT NULL AND date_valid = date_exchange_rate
), carried AS (
    SELECT s.source_id, s.date_valid,
        max(p.date_valid) OVER (PARTITION BY s.source_id ORDER BY s.date_valid
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS date_exchange_rate
    FROM spine s LEFT JOIN pub p ON p.source_id = s.source_id AND p.date_valid = s.date_valid
)"""

CARRY_FORWARD_SELECT = """SELECT c.source_id, c.date_valid, c.date_exchange_rate, r.country_name, r.currency_name,
    r.currency_ammount, r.currency_code, r.exchange_rate_amount
FROM carried c JOIN fx_rates r ON r.source_id = c.source_id AND r.date_valid = c.date_exchange_rate"""


def weekly_sql_over(prefix_ctes: str, week_expr: str, select: str) -> str:
    """Weekly statement whose ``fx_rates`` and ``fx_days`` are defined by ``prefix_ctes``."""
    return f"""WITH {prefix_ctes},
{ANCHOR_CTE},
{ANCHORED_PAIRS_CTE},
{weekly_groups_cte(week_expr)}
SELECT {select} FROM g"""
