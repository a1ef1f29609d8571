"""Low-cost approximations of the full table: sketches with known error bounds, and sampling."""
