"""Batch entry points. Each takes input paths and an output folder, and returns its main table."""
