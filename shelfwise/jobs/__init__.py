"""Batch jobs. Each reads tables from a store, applies operators and writes its results back."""
