"""Batch analytics jobs, one package per subject area."""
