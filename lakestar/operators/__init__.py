"""DataFrame operators: member matching, surrogate keys, lookups and upserts."""
