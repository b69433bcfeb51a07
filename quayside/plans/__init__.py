"""Batch job definitions: inputs, build order and output locations."""
