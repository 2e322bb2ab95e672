"""Declared schemas, table readers and writers, and the upload landing folder."""
