"""Iterative graph algorithms built from joins and aggregations.

Each algorithm checkpoints its state to shared storage, which truncates lineage and tolerates executor
loss. Only counts and other convergence metrics are collected to the driver.
"""
