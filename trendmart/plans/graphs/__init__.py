"""Graph analyses: connected components, linked accounts, spelling clusters and search paths."""
