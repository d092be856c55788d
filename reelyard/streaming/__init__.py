"""Structured Streaming jobs that incrementally update the warehouse tables as files arrive."""
