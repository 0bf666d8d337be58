"""Sources and sinks: raw tables, CSV uploads, JSON export, versioned table store."""
