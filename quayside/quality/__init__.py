"""Data quality audits that report issues in the raw data and how cleaning handles them."""
