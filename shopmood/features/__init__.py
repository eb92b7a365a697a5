"""The order fact table and the product, seller and customer features derived from it."""
