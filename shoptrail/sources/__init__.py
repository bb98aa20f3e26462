"""Readers for the input tables and streams."""
