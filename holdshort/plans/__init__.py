"""Airport domain logic as DataFrame transformations, composed from the generic operators."""
