"""Write operations on the ledger and accounts.

Each function builds a list of changes for `Warehouse.commit`. Input rows that the
warehouse has already processed are skipped, so replaying a batch is idempotent.
"""
