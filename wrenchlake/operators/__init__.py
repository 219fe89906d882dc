"""DataFrame-to-DataFrame operators over the workshop tables."""
