"""Whole jobs: read the tables under a folder, run operators, return results."""
