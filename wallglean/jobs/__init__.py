"""Batch jobs. Each reads, transforms and commits, and is safe to rerun after a failure at any point."""
