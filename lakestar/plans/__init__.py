"""Jobs composed from the operators: silver, dimensions, fact, star and reports."""
