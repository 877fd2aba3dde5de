"""Shared test helpers."""


def rows(df, order=None):
    """Collect as sorted tuples for order-insensitive comparison."""
    cols = order or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
