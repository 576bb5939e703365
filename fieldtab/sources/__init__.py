"""Declared schemas, readers and writers for the survey exports and metadata."""
