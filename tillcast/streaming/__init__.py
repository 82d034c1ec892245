"""Structured Streaming jobs.

Each call processes all available input and returns. Checkpoints are stored in the warehouse, so
the next call resumes without losing or duplicating rows, even after a failure.
"""
