"""Jobs that write: catalog setup, ingest, loads, reports and exports."""
