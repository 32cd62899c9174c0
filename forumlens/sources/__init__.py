"""Readers for the raw line formats, versioned tables, and text sinks."""
