"""Runnable queries and jobs over a folder of input tables."""
