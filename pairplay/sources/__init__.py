"""Readers and writers for input tables, text files, JSON records, stored tables and models."""
