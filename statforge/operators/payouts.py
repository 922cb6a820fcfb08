"""Logged purchases matched with the payout statements of the app stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_lines(purchase_cash_log: DataFrame, store_payout_log: DataFrame) -> DataFrame:
    """Purchases and statement lines, each once: ``table_name, line, order_id, amount``.

    ``order_id`` is the order reference in upper case without white space
    around it, and NULL if nothing is left.
    """
    def lines(table: DataFrame, name: str, line: str, amount: str) -> DataFrame:
        reference = F.upper(F.regexp_replace("store_order_id", r"^\s+|\s+$", ""))
        return table.select(
            F.lit(name).alias("table_name"), F.col(line).alias("line"), F.nullif(reference, F.lit("")).alias("order_id"),
            F.coalesce(amount, F.lit(0)).cast("long").alias("amount"),
        )

    both = lines(purchase_cash_log, "purchase_cash_log", "log_idx", "real_price").unionByName(
        lines(store_payout_log, "store_payout_log", "line_idx", "amount")
    )
    return both.dropDuplicates(["table_name", "line"])


def reconcile_payouts(lines: DataFrame) -> DataFrame:
    """Logged and paid amount of every order in ``lines``, and whether they agree."""
    logged = F.col("table_name") == "purchase_cash_log"
    orders = lines.where("order_id is not null").groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(logged, F.col("amount"))), F.lit(0)).alias("logged_amount"),
        F.coalesce(F.sum(F.when(~logged, F.col("amount"))), F.lit(0)).alias("paid_amount"),
        F.count_if(logged).alias("purchases"), F.count_if(~logged).alias("payouts"),
    )
    status = (
        F.when(F.col("logged_amount") == F.col("paid_amount"), "matched")
        .when(F.col("payouts") == 0, "not_paid").when(F.col("purchases") == 0, "not_logged").otherwise("amount_differs")
    )
    return orders.select("order_id", "logged_amount", "paid_amount", status.alias("status"))
