"""Reusable SQL fragments shared by the DuckDB queries."""

EVENT = "event_id, event_time, user_id, event_type, amount"
DELIVERY = f"{EVENT}, _ingested_at, _source_file"
DELIVERY_ORDER_COLUMNS = (
    "_ingested_at, event_time, _source_file, amount, user_id, event_type"
)
MESSAGE_ORDER_COLUMNS = (
    "delivered_at, event_time, source_file, amount, user_id, event_type"
)
SUMMARY_COLUMNS = "event_date, event_type, event_count, unique_users, total_amount, avg_amount, last_event_at"
IS_VALID = "event_id IS NOT NULL AND event_time IS NOT NULL"
IS_REVENUE = "event_type IN ('purchase', 'refund', 'subscription')"
IS_NOT_BLANK = r"regexp_matches(raw_line, '[^\s\v]')"
PERCENT_VALID = "(((total - invalid) * 20000 + total) // (2 * total)) / 100"
METRICS = """
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_amount,
    max(event_time) AS last_event_at
"""


def utc_date(timestamp_expr: str = "event_time") -> str:
    """Build SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"timezone('UTC', {timestamp_expr})::DATE"


def period_start(grain: str) -> str:
    """Build SQL that truncates the UTC event date to ``grain``, such as week or month."""
    return f"date_trunc('{grain}', {utc_date()})::DATE"


def desc_nulls_last(columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def latest_valid_deliveries(
    relation: str = "bronze_events",
    where: str = "true",
    rank: str = DELIVERY_ORDER_COLUMNS,
) -> str:
    """Build a subquery for the latest valid delivery of each event, as ordered by ``rank``."""
    return f"""(
        SELECT * FROM {relation} WHERE {IS_VALID} AND {where}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {desc_nulls_last(rank)}) = 1
    )"""


def daily_summary_query(events: str) -> str:
    """Build a subquery that aggregates events into the Gold daily summary."""
    return f"(SELECT {utc_date()} AS event_date, event_type, {METRICS} FROM {events} GROUP BY 1, 2)"


def revenue_mart_query(summary: str) -> str:
    """Build the revenue mart query over Gold, using correlated subqueries for running totals."""
    return f"""
        WITH days AS (
            SELECT event_date, event_type, sum(total_amount) AS total_revenue,
                sum(unique_users)::BIGINT AS paying_users,
                sum(event_count)::BIGINT AS transaction_count,
                row_number() OVER (PARTITION BY event_type ORDER BY event_date) AS place
            FROM {summary} WHERE event_date >= DATE '2024-01-01' AND {IS_REVENUE}
            GROUP BY event_date, event_type
        )
        SELECT * EXCLUDE (place),
            total_revenue::DOUBLE / nullif(paying_users, 0) AS revenue_per_user,
            (SELECT sum(total_revenue) FROM days WHERE event_type = this.event_type
                AND place BETWEEN this.place - 6 AND this.place) AS revenue_7d,
            (SELECT sum(total_revenue) FROM days WHERE event_type = this.event_type
                AND event_date BETWEEN date_trunc('month', this.event_date) AND this.event_date
            ) AS revenue_mtd
        FROM days AS this
    """


def try_cast_timestamp(expr: str) -> str:
    """Build SQL that casts an ISO 8601 string to a timestamp, or NULL if it is invalid."""
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    date_pattern = r"\d{4}-\d\d-\d\d"
    return rf"""CASE
        WHEN regexp_full_match(trim({expr}), '{date_pattern}({time_pattern})?')
            THEN timezone('UTC', try_cast(trim({expr}) AS TIMESTAMP))
        WHEN regexp_full_match(trim({expr}), '{date_pattern}{time_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(trim({expr}) AS TIMESTAMPTZ)
    END"""


def try_cast_bigint(expr: str) -> str:
    """Build SQL that casts a string to a 64-bit integer, or NULL if it is invalid."""
    return rf"try_cast(regexp_extract({expr}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)"


def try_cast_number(expr: str, data_type: str = "DECIMAL(18, 2)") -> str:
    """Build SQL that casts a string to a numeric type, or NULL if it is invalid."""
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return rf"try_cast(regexp_extract({expr}, '^\s*({number_pattern})\s*$', 1) AS {data_type})"


def concat_matching_names(conditions: dict[str, str]) -> str:
    """Build SQL for a comma-separated list of the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


JSON_RECORDS = rf"""(
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{{')
        THEN raw_line END::JSON AS record
    FROM raw_json_lines WHERE {IS_NOT_BLANK}
)"""

MERGED_SILVER = latest_valid_deliveries(
    f"(SELECT {DELIVERY} FROM silver_events UNION ALL SELECT {DELIVERY} FROM bronze_events)"
)

# One row per event in Bronze or Silver: its source and target rows, and whether the source ranks higher.
MERGE_PAIRS = f"""(
    WITH sides AS (
        SELECT {DELIVERY}, true AS delivered FROM {latest_valid_deliveries()}
        UNION ALL SELECT {DELIVERY}, false FROM silver_events
    )
    SELECT event_id,
        any_value(sides) FILTER (delivered) AS source,
        any_value(sides) FILTER (NOT delivered) AS target,
        first(delivered ORDER BY {desc_nulls_last(DELIVERY_ORDER_COLUMNS)}, delivered) AS wins
    FROM sides GROUP BY event_id
)"""

_CAST_FAILURE_PREDICATES = {
    name: f"{name} IS NULL AND legacy.{name} IS NOT NULL"
    for name in ("event_time", "user_id", "amount")
}

TYPED_LEGACY = f"""(
    SELECT *, {concat_matching_names(_CAST_FAILURE_PREDICATES)} AS failed_columns FROM (
        SELECT legacy, load_day, event_id, event_type, {try_cast_timestamp("event_time")} AS event_time,
            {try_cast_bigint("user_id")} AS user_id, {try_cast_number("amount")} AS amount
        FROM legacy_events AS legacy
    )
)"""
