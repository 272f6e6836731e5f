"""tally: ledger analytics on Spark.

A personal-finance ledger (users own accounts, every money movement is booked on
one account and tagged with a shared category, and each account caches its
balance) processed as DataFrame and Structured Streaming jobs: reports,
running balances, reconciliation and repair, owner-scoped views, request-log
validation and replay, data-quality audits and streaming balance upkeep.
"""

from tally.ledger import Ledger, read_ledger
from tally.functions.money import BalanceRule
from tally.session import configure

__all__ = ["Ledger", "BalanceRule", "configure"]
