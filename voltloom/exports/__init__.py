"""Write and refresh outputs: CSV exports, the export ledger and persisted tables."""
