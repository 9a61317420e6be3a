"""Models trained on clicks and orders, each evaluated on a period after its training data."""
