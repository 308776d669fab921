"""Table schemas, the warehouse that jobs read from, and readers for landed payloads."""
