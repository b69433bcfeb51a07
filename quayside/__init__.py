"""Spark jobs that turn raw product, shipment and stock records into business tables."""

__version__ = "0.1.0"
