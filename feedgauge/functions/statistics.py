"""Statistics on small arrays, for sliding window frames where Spark's ``median`` is unsupported."""


def median_of_sorted(values: str) -> str:
    """Return a sorted array's median, averaging the middle two for even sizes; null if empty."""
    return f"((get({values}, (size({values}) - 1) >> 1) + get({values}, size({values}) >> 1)) / 2)"
