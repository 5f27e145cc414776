"""Listing-level drill-downs of feed counts. A *listing* is one instrument on one feed."""
