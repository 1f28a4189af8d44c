"""Data quality checks for the graph, the staged files and tables, and the mart pipeline."""
