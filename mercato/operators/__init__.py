"""DataFrame operators: cleaning, enrichment, dimensions, facts and marts."""
