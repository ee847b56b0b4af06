"""Typed access to the stored tables, file readers and writers, and extract cleaning."""
