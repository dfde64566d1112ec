"""DataFrame operators: lookups, harmonisation, curation, analytics, quality, series and models."""
