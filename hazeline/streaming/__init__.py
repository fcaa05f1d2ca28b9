"""Streaming jobs whose output tables are independent of input order and micro-batch boundaries."""
