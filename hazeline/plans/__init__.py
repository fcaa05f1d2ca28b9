"""Batch jobs. Each combines operators and publishes its tables in a store commit."""
