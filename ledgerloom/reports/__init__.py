"""Reports on accounts, customers, branches and the ledger."""
