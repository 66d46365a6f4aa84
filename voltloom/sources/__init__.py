"""Lab data ingestion: declared schemas, files, databases and stored tables."""
