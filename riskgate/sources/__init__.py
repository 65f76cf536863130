"""Readers and conformers for the raw event tables and model files."""
