"""Sources and sinks: input tables, CSV snapshots, warehouse tables and SQL databases."""
