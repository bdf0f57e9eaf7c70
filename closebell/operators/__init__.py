"""Domain-agnostic DataFrame operators, all resilient to data skew from hot keys."""
