"""Structured Streaming jobs.

Each job takes a streaming DataFrame from any source and a warehouse, and returns the running
query. Transactions can arrive years late and must never be dropped, so no watermarks are used.
Sums and maxima are kept in Spark's state store. State that would route all rows of a hot
account through one task, or hold the entire ledger, is kept in tables instead.
"""
