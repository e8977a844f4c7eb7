"""DataFrame operators: stream records, nested data, routing, top-k, interval joins and sessions."""
