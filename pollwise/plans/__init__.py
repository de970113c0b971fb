"""Whole jobs and one runnable entry per named table."""
