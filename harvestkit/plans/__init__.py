"""Whole jobs: each reads the landed tables under a root folder and returns a DataFrame."""
