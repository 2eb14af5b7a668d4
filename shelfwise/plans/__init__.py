"""Building blocks for query plans that stay balanced under data skew."""
