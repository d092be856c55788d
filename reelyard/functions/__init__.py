"""Column expressions for text, URLs, arrays and ratings in film data."""
