"""Domain-agnostic DataFrame operators, parameterized by keys and columns."""
