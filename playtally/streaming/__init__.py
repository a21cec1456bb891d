"""Structured Streaming jobs that incrementally update results as plays arrive.

Each job stores its tables and checkpoints under its output directory, processes all available
files and stops. Rerunning with the same directory resumes from the checkpoint. If ``every_sec``
is set, the job keeps running and polls for new files at that interval.
"""
