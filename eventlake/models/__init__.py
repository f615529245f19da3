"""Models trained on events and trips. Models that take a cutoff train only on data before it."""
