"""Declared schemas of the eight source logs and of the statistics table.

Every log is read through one of these schemas, so a query never depends on
what a Parquet footer happens to say. ``REQUIRED`` lists the columns the daily
statistics job itself reads; the other columns are optional extras that some
analytics need and ask for explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_SCHEMAS: dict[str, T.StructType] = {
    "signup_log": T.StructType([
        T.StructField("log_idx", T.LongType()),
        T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("recv_time", T.TimestampNTZType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("device_key", T.StringType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("app_store", T.IntegerType()),
    ]),
    "daily_unique_login": T.StructType([
        T.StructField("login_date", T.DateType()),
        T.StructField("account_idx", T.LongType()),
    ]),
    "purchase_cash_log": T.StructType([
        T.StructField("log_idx", T.LongType()),
        T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("recv_time", T.TimestampNTZType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("real_price", T.LongType()),
        T.StructField("store_order_id", T.StringType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("app_store", T.IntegerType()),
    ]),
    "ccu_log": T.StructType([
        T.StructField("ccu_time", T.TimestampNTZType()),
        T.StructField("world_id", T.IntegerType()),
        T.StructField("ccu_count", T.IntegerType()),
    ]),
    "withdrawal_log": T.StructType([
        T.StructField("log_idx", T.LongType()),
        T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("recv_time", T.TimestampNTZType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("log_type", T.IntegerType()),
    ]),
    "logout_log": T.StructType([
        T.StructField("log_idx", T.LongType()),
        T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("recv_time", T.TimestampNTZType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("play_time_sec", T.IntegerType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("app_store", T.IntegerType()),
    ]),
    "login_log": T.StructType([
        T.StructField("log_idx", T.LongType()),
        T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("recv_time", T.TimestampNTZType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("app_store", T.IntegerType()),
        T.StructField("client_version", T.StringType()),
        T.StructField("device_key", T.StringType()),
    ]),
    "effective_signup_log": T.StructType([
        T.StructField("character_idx", T.LongType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("world_id", T.IntegerType()),
        T.StructField("character_name", T.StringType()),
        T.StructField("create_time", T.TimestampNTZType()),
    ]),
}

# Tables beside the logs that some analytics read; the daily statistics need none of them.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "session_log": T.StructType([
        T.StructField("session_id", T.LongType()),
        T.StructField("login_log_idx", T.LongType()),
        T.StructField("logout_log_idx", T.LongType()),
    ]),
    "store_payout_log": T.StructType([
        T.StructField("line_idx", T.LongType()),
        T.StructField("payout_date", T.DateType()),
        T.StructField("store_order_id", T.StringType()),
        T.StructField("app_store", T.IntegerType()),
        T.StructField("amount", T.LongType()),
    ]),
    "offer_log": T.StructType([
        T.StructField("offer_idx", T.LongType()),
        T.StructField("account_idx", T.LongType()),
        T.StructField("offer_time", T.TimestampNTZType()),
        T.StructField("price_group", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("bought_time", T.TimestampNTZType()),
    ]),
}

# Columns the daily statistics job reads from each log; a file without one of
# them cannot feed the job and is rejected when read.
REQUIRED: dict[str, tuple[str, ...]] = {
    "signup_log": ("log_time", "device_key"),
    "daily_unique_login": ("login_date", "account_idx"),
    "purchase_cash_log": ("log_time", "account_idx", "real_price"),
    "ccu_log": ("ccu_time", "ccu_count"),
    "withdrawal_log": ("log_time", "log_type"),
    "logout_log": ("log_time", "play_time_sec"),
    "login_log": ("log_time",),
    "effective_signup_log": ("create_time",),
}

# The time column that places a row of each log on a day.
TIME_COLUMN: dict[str, str] = {
    "signup_log": "log_time",
    "daily_unique_login": "login_date",
    "purchase_cash_log": "log_time",
    "ccu_log": "ccu_time",
    "withdrawal_log": "log_time",
    "logout_log": "log_time",
    "login_log": "log_time",
    "effective_signup_log": "create_time",
}

LOG_NAMES: tuple[str, ...] = tuple(LOG_SCHEMAS)

# The five event logs that carry a log row id and a receive time.
EVENT_LOGS: tuple[str, ...] = (
    "signup_log", "login_log", "logout_log", "purchase_cash_log", "withdrawal_log",
)

STAT_KEY: tuple[str, ...] = ("created_date", "type", "location", "app_store")
STAT_SLOTS: tuple[str, ...] = ("value_int", "value_bigint", "value_nvarchar", "value_date")

# Rows of a report, before they are stamped with a refresh time.
REPORT_SCHEMA = T.StructType([
    T.StructField("created_date", T.DateType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("value_int", T.LongType()),
    T.StructField("value_bigint", T.LongType()),
    T.StructField("value_nvarchar", T.StringType()),
    T.StructField("value_date", T.TimestampNTZType()),
    T.StructField("location", T.IntegerType()),
    T.StructField("app_store", T.IntegerType()),
])

# The stored statistics table.
GAME_STAT_SCHEMA = T.StructType(
    list(REPORT_SCHEMA.fields) + [T.StructField("refresh_time", T.TimestampNTZType())]
)

REPORT_COLUMNS: tuple[str, ...] = tuple(REPORT_SCHEMA.fieldNames())
GAME_STAT_COLUMNS: tuple[str, ...] = tuple(GAME_STAT_SCHEMA.fieldNames())
