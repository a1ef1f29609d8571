"""Domain-independent DataFrame operators designed to tolerate key skew."""
