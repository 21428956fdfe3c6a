"""Composed jobs: ingest, batch runs and reports over a folder of tables."""
