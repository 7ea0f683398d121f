"""Models trained on product data and topic traffic."""
