"""DataFrame operators: ingest, filters, activity counts, threads, ranking, exports, metrics."""
