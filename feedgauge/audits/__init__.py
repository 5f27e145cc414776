"""Data quality audits for stored quotes that the reports silently drop or wrongly accept."""
