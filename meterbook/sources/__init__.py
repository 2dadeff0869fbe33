"""Readers for raw source data, and readers and writers for the tables that the jobs maintain."""
