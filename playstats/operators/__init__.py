"""Generic, domain-independent DataFrame operators.

Each operator handles data skew: a hot key can account for a large share of the rows without overloading one task.
"""
