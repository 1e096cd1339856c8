"""Shared column expressions and distributed ranking helpers."""
