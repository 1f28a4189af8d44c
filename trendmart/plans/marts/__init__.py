"""The trends mart, its intermediate aggregates, and its backfill and refresh plans."""
