"""Models trained on quote data to predict the behaviour of feeds, listings and instruments."""
