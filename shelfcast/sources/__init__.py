"""Readers for the raw exports and storage for results."""
