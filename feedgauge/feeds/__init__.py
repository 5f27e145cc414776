"""Feed and exchange health checks that automate manual inspection of the report grids.

A *feed* is the quotes of one asset class from one exchange.
"""
