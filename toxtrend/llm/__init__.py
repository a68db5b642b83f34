"""Training-data operators: dedup, search, formatting, tokens, scoring, placement and mixing."""
