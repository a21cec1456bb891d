"""Song charts and play totals by artist, genre and mood."""
