"""User ratings: per-movie rating classes, reports, rater bias offsets and audience overlap."""
