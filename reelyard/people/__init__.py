"""Credits, ratings, network analysis and entity resolution for actors and directors."""
