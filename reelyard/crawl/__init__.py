"""Extraction, enrichment, normalisation and crawl monitoring for stored pages and like widgets."""
