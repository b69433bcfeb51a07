"""DataFrame transformations that build the silver, gold and model tables."""
