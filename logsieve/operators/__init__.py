"""DataFrame-to-DataFrame operators of the threat-analytics pipeline."""
