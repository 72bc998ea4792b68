"""Ledgers, logs, alerts, reconciliation and data quality checks."""
