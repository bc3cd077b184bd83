"""DataFrame operators over the clickstream tables."""
