"""The daily ETL pipeline: graph to CSV snapshot, snapshot to anchor tables, warehouse access."""
