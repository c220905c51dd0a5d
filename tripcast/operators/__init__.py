"""DataFrame → DataFrame operators: trip cleaning, weather normalization,
slots, enrichment, marts, reports, statistics, keys and conformance."""
