"""Ledger cleaning, dashboard KPIs and a sales warehouse on Apache Spark."""

__version__ = "0.1.0"
