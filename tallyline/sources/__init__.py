"""Sources and sinks: raw tables under declared schemas, cursor scans, the paged API and the layer store."""
