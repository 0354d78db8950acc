"""Retail-bank reporting, fraud screening and posting on Apache Spark."""

from ledgerloom.session import get_session
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.locations import open_bank, working_copy
from ledgerloom.sources.warehouse import Warehouse

__all__ = ["Bank", "Warehouse", "get_session", "open_bank", "working_copy"]
