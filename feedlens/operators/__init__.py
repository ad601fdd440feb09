"""DataFrame-to-DataFrame operators. None of them reads the clock or collects data."""
