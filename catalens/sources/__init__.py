"""Readers for the catalogue tables and the raw catalogue dump."""
