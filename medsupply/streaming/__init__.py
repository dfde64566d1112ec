"""Structured Streaming jobs that keep interim tables current as files arrive."""
