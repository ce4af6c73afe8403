"""Readers for input tables and source files, and writers for job output."""
