"""Generic DataFrame transformations that tolerate key skew."""
