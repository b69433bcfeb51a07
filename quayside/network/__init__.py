"""Graph analytics over warehouses and the routes between them."""
