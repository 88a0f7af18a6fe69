"""Readers and writers for data files, baselines, models, reports and incrementally loaded tables."""
