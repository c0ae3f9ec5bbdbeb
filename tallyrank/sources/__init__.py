"""Readers and writers for input tables, text files, reports, stored state and models."""
