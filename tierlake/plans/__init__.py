"""Batch jobs that read from the lake, apply operators and write results. All are safe to rerun."""
