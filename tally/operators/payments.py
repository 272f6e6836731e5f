"""Standing payments found in the history of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.ledger import Ledger

# Days from one monthly payment to the next: the length of a month.
MONTH_DAYS = (28, 31)


def recurring_payments(ledger: Ledger, min_payments: int = 3) -> DataFrame:
    """Expenses of one amount and category that leave an account a month apart.

    Returns account_id, category_id, amount, first_date, last_date and
    payment_count of every unbroken series of at least `min_payments` dates.
    Payments count by the day the money moved, several alike on one day once, so
    the window sees at most one row a day for each kind of payment, however busy
    the account is."""
    alike = ["account_id", "category_id", "amount"]
    days = ledger.transactions.filter("type = 'expense'").select(*alike, "transaction_date").distinct()
    by_day = Window.partitionBy(*alike).orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(by_day))
    starts = F.when(gap.between(*MONTH_DAYS), 0).otherwise(1)
    return (days.withColumn("_starts", starts).withColumn("_series", F.sum("_starts").over(by_day))
            .groupBy(*alike, "_series")
            .agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
                 F.count(F.lit(1)).alias("payment_count"))
            .filter(F.col("payment_count") >= min_payments).drop("_series"))
