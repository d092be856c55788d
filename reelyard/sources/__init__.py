"""Input file readers and crash-safe table storage."""
