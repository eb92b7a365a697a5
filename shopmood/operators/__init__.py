"""Generic DataFrame transformations: cleaning, skew-resistant joins and windows, and statistics."""
