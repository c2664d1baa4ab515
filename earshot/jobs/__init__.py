"""Batch jobs that persist their results. Each job owns a few named subfolders of its output folder."""
