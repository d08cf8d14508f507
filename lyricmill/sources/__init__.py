"""Readers and writers: input tables, text and CSV files, versioned outputs and stored tables."""
