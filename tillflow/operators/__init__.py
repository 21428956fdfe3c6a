"""DataFrame-to-DataFrame steps: files, rows, enrichment, marts and the ledger."""
