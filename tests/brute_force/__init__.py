"""Brute-force Python reference implementations of jobs that are hard to express in SQL."""
