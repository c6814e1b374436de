"""Models trained on the collected data with MLlib."""
