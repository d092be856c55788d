"""Batch jobs that read input files or warehouse tables and write their results to a target folder."""
