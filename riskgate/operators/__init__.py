"""Keyed, ordered and aggregate operators over event tables."""
