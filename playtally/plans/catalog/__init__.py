"""Song catalog maintenance: updates, history, audits, indexes and exports."""
