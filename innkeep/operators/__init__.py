"""DataFrame-to-DataFrame jobs over the lodging tables."""
