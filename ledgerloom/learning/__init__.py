"""Models trained on the ledger: fraud, anomalies, customer segmentation, dormancy and branch activity."""
