"""Sources and sinks: landed raw tables, CSV files bound by header, warehouse tables."""
