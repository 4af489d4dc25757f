"""Sources and sinks: declared schemas, readers, writers and payload parsing."""
