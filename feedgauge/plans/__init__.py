"""Lazy transformations shared by the reports and analyses."""
