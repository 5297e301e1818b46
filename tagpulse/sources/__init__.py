"""Readers for the tables and text folders the jobs consume."""
