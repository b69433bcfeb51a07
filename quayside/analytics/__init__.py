"""Reports on suppliers, routes, shipments, stock and products.

The functions take silver or current-state tables, either persisted or derived on the fly.
"""
