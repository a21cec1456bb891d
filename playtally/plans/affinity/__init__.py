"""Song and artist affinity, based on shared listeners and play order."""
