"""DataFrame transformations that are independent of storage paths and modify no tables."""
