"""DataFrame operators for CDC and history tables, independent of the orders domain."""
