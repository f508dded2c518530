"""Archive search: field filters, full-text search, facets, pagination and page collection."""
