"""Spark jobs that turn film ratings and crawled film pages into tables, reports and predicted ratings."""
