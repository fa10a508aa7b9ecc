"""Transaction ledger ingestion, cleaning and data quality reporting."""
