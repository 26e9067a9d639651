"""Models trained on the shop's data and evaluated on held-out data."""
