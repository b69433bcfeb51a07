"""Machine learning models trained on shipment, inventory and catalog data."""
