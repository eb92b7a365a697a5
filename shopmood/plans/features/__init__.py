"""Jobs that build the fact table and the product, seller, payment and customer features."""
