"""Batch jobs that write reports, tables or models to an output folder."""
