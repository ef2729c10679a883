"""Structured Streaming jobs: scorers that append to archives and live aggregates.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes through a sink that commits once per micro-batch, so a restart neither
loses nor repeats rows.
"""
