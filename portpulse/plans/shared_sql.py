"""Shared DuckDB common table expressions (CTEs) used to build the queries' SQL statements."""

SAMPLES_CTE = """
samples AS (SELECT * FROM port_stats WHERE COLUMNS(*) IS NOT NULL AND port <> 4294967294)"""

MIDPOINT_SEQ_EXPR = "(SELECT (min(seq)::HUGEINT + max(seq)) / 2 FROM port_stats)"


def status_sql(rx_expr: str, scale: str = "1") -> str:
    """Build a CASE expression that maps ``rx_expr / scale`` received bytes to a load status."""
    return (
        f"CASE WHEN {rx_expr} < 500000::HUGEINT * {scale} THEN 'Normal' "
        f"WHEN {rx_expr} < 50000000::HUGEINT * {scale} THEN 'High' WHEN {rx_expr} IS NOT NULL THEN 'Congested' END"
    )


STATUS_EXPR = status_sql("rx_rate")
IS_TEST_EXPR = "('0x' || substr(md5('42:' || seq), 1, 8))::BIGINT % 100 < 30"


def series_sql(source_table: str, order_by: str = "ts, seq") -> str:
    """Build the ``deltas``, ``rates`` and ``features`` CTEs from the samples in ``source_table``."""
    return f"""
deltas AS (
    SELECT *, lag(ts) OVER series AS since,
           try_cast(rx_bytes::HUGEINT - lag(rx_bytes) OVER series AS BIGINT) AS rx_rate,
           try_cast(tx_bytes::HUGEINT - lag(tx_bytes) OVER series AS BIGINT) AS tx_rate
    FROM {source_table} WINDOW series AS (PARTITION BY datapath, port ORDER BY {order_by})),
rates AS (SELECT * FROM deltas WHERE rx_rate >= 0 AND tx_rate >= 0),
features AS (
    SELECT *, lag(rx_rate) OVER series AS rx_rate_lag1, lag(tx_rate) OVER series AS tx_rate_lag1
    FROM rates WINDOW series AS (PARTITION BY datapath, port ORDER BY {order_by})
    QUALIFY rx_rate_lag1 IS NOT NULL)"""


DATED_FEATURES_CTES = f"{SAMPLES_CTE}, {series_sql('samples')}"

STREAMED_FEATURES_CTES = f"""{SAMPLES_CTE},
accepted AS (SELECT * FROM samples QUALIFY ts = max(ts) OVER (PARTITION BY datapath, port ORDER BY seq)),
{series_sql("accepted")}"""


def _parse_integer_sql(column: str) -> str:
    """Build an expression that parses a string column as BIGINT.

    The decimal point is shifted with string operations, which is exact for input of any length.
    """
    pattern = r"' *([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *'"
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({column}, {pattern}, {group})" for group in (1, 2, 3, 4)
    )
    digits = f"rtrim({integer_part} || {fraction}, '0')"
    n_zeros = f"(try_cast(coalesce(nullif({exponent}, ''), '0') AS INT) + length({integer_part}) - length({digits}))"
    return f"""CASE WHEN NOT regexp_full_match({column}, {pattern}) OR {integer_part} || {fraction} = '' THEN NULL
        WHEN {digits} = '' THEN 0
        WHEN {n_zeros} BETWEEN 0 AND 18 THEN try_cast({sign} || {digits} || repeat('0', {n_zeros}) AS BIGINT) END"""


TYPED_FIELD_EXPRS = f"""
    CASE WHEN regexp_full_match(clock, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
         THEN split_part(clock, ':', 1)::INT * 3600 + split_part(clock, ':', 2)::INT * 60
              + split_part(clock, ':', 3)::INT END AS second_of_day,
    {", ".join(f"{_parse_integer_sql(name)} AS {name}" for name in ("datapath", "port", "rx_bytes", "tx_bytes"))}"""

VALIDATED_LOG_CTES = f"""
typed AS (SELECT seq, {TYPED_FIELD_EXPRS} FROM counter_log),
validated AS (
    SELECT *, CASE WHEN port = 4294967294 THEN 'management'
                   WHEN datapath IS NULL OR port IS NULL OR rx_bytes IS NULL OR tx_bytes IS NULL THEN 'bad_number'
                   WHEN second_of_day IS NULL THEN 'bad_clock' ELSE 'ok' END AS verdict
    FROM typed),
complete AS (SELECT *, second_of_day AS ts FROM validated WHERE verdict = 'ok')"""

LOG_FEATURES_CTES = f"{VALIDATED_LOG_CTES}, {series_sql('complete')}"

REPLY_ENTRIES_CTE = """
entries AS (
    SELECT reply_id, entry_index::INT AS entry_index, ts, datapath,
           entry.port_no AS port, entry.rx_bytes AS rx_bytes, entry.tx_bytes AS tx_bytes
    FROM (SELECT reply_id, ts, datapath, unnest(body) AS entry, generate_subscripts(body, 1) - 1 AS entry_index
          FROM port_replies)
    WHERE entry IS NOT NULL AND entry.port_no IS DISTINCT FROM 4294967294)"""

LOG_LINES_CTE = r"""
lines AS (
    SELECT file_name, modified_at, place, len(fields)::INT AS n_fields, nullif(fields[1], '') AS clock,
           nullif(fields[2], '') AS datapath, nullif(fields[3], '') AS port,
           nullif(fields[4], '') AS rx_bytes, nullif(fields[5], '') AS tx_bytes
    FROM (SELECT *, string_split(line, ',') AS fields
          FROM (SELECT file_name, modified_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS place
                FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\n|\r') AS texts FROM log_files)))
    WHERE line NOT IN ('', 'timestamp,datapath,port,rx_bytes,tx_bytes'))"""

CONNECTION_EVENTS_CTE = """
known AS (SELECT * FROM switch_events WHERE datapath IS NOT NULL AND state IN ('MAIN', 'DEAD'))"""

SESSIONS_CTES = f"""{CONNECTION_EVENTS_CTE},
changes AS (
    SELECT * FROM known QUALIFY state <> lag(state, 1, 'DEAD') OVER (PARTITION BY datapath ORDER BY ts, seq)),
sessions AS (
    SELECT seq AS start_seq, datapath, ts AS started_at,
           lead(ts) OVER (PARTITION BY datapath ORDER BY ts, seq) AS ended_at
    FROM changes QUALIFY state = 'MAIN')"""
