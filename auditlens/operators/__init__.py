"""DataFrame-to-DataFrame operators: membership, reports, catalog, sessions, audits, ingest, registry."""
