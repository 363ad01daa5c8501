"""Readers for the delivered feeds and catalogs, and CSV sinks."""
