"""Generic DataFrame transformations that are independent of the housing domain."""
