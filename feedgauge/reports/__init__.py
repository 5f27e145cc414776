"""The daily and monthly coverage reports: distinct priced instruments per exchange and period."""
