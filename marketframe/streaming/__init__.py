"""Incremental jobs on Structured Streaming: each landed file or row once."""
