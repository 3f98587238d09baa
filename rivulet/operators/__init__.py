"""Reusable ``DataFrame -> DataFrame`` operators; each returns a lazy plan."""
