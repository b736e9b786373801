"""DataFrame-to-DataFrame operators: windows, attribution, facts, merges, checks."""
