"""Readers for the registry, catalog and log tables, the server's CSV day files and rosters, and sinks."""
