"""DataFrame-to-DataFrame steps: normalisers, checks, accounting and sinks."""
