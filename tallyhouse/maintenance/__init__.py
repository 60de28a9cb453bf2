"""Batch jobs that keep stored tables up to date. Each job commits once per step and is safe to rerun."""
