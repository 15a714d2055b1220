"""Input schemas and network constants."""

# A series holds the samples of one switch port; ``datapath`` is the switch ID.
SERIES_KEY = ("datapath", "port")
COUNTER_COLUMNS = ("rx_bytes", "tx_bytes")
RATE_COLUMNS = ("rx_rate", "tx_rate")
LAG_COLUMNS = ("rx_rate_lag1", "tx_rate_lag1")

# OpenFlow port number of a switch's local management port, which carries no user traffic.
MANAGEMENT_PORT = 4294967294
# Switch polling interval in seconds.
POLL_SECONDS = 5
# Sentinel that sorts before any row's seq.
BEFORE_FIRST_SEQ = -(2**63)
# The relevant switch connection states: ready for polling, or disconnected.
CONNECTED, DISCONNECTED = "MAIN", "DEAD"

# CSV counter log header and the column names used after reading. ``clock`` is a time of day with no date.
LOG_HEADER = "timestamp,datapath,port,rx_bytes,tx_bytes"
LOG_FIELDS = ("clock", *SERIES_KEY, *COUNTER_COLUMNS)

SAMPLE_FIELDS = ("seq", "ts", *SERIES_KEY, *COUNTER_COLUMNS)

PORT_STATS_SCHEMA = "seq BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, port BIGINT, rx_bytes BIGINT, tx_bytes BIGINT"
PORT_REPLIES_SCHEMA = (
    "reply_id BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, "
    "body ARRAY<STRUCT<port_no: BIGINT, rx_bytes: BIGINT, tx_bytes: BIGINT>>"
)
PORT_SPEEDS_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, port BIGINT, speed_bps BIGINT"
)
SWITCH_EVENTS_SCHEMA = "seq BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, state STRING"
COUNTER_LOG_SCHEMA = "seq BIGINT, clock STRING, datapath STRING, port STRING, rx_bytes STRING, tx_bytes STRING"
LOG_FILES_SCHEMA = "file_name STRING, modified_at TIMESTAMP_NTZ, file_text STRING"

FEATURES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP_NTZ, datapath BIGINT, port BIGINT, "
    "rx_rate BIGINT, tx_rate BIGINT, rx_rate_lag1 BIGINT, tx_rate_lag1 BIGINT"
)
