"""Whole runs: the layered build, restarts and month-by-month refreshes."""
