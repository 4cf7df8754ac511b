"""DataFrame-to-DataFrame operators over the market tables."""
