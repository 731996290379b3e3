"""Writers: text reports one line per entry, and stored tables."""
