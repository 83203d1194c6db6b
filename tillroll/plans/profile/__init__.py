"""Profiling of cleaned order lines: exact and approximate statistics, and stratified sampling."""
