"""DataFrame-to-DataFrame steps. Each takes its session from its input."""
