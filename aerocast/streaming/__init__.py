"""Structured Streaming jobs. Each keeps a durable checkpoint and writes every micro-batch idempotently."""
