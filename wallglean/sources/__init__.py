"""I/O for Parquet tables, the database, the Kafka broker, remote hosts and the image store."""
