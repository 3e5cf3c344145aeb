"""Column expressions: text normalisation, lenient parsing and predicates."""
