"""Flat movie metadata: cleaning, profiling, catalogue matching and reporting."""
