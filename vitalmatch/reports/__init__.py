"""DataFrame transformations that build reports from cleaned records, candidates and matches."""
