"""Fraud detection rules, ledger audits and transfer graph analysis."""
