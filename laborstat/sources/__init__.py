"""Readers of the survey tables, delimited files, extract lines and the catalog table."""
