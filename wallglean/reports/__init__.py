"""Read-only reports on the crawl, the CDC log and the collected data."""
