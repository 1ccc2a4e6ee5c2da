"""DataFrame operators: enrichment, recall rules, profiling, cleaning, tags, feed."""
