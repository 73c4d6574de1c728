"""DataFrame operators: ingest, corridors, pricing, customers, marts, quality."""
