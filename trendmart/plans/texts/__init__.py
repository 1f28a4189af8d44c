"""Search text analysis: unlisted texts, fuzzy matches to listed texts, and keywords."""
