"""Domain-agnostic DataFrame operators that tolerate hot keys."""
