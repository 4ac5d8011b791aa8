"""Table readers, export scans, lookup tables, routing and warehouse sinks."""
