"""Structured Streaming jobs.

Each job processes all available data and then stops. It checkpoints to ``output_dir``, so the
next run with the same folder resumes where it left off.
"""
