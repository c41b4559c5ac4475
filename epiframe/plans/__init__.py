"""Analyses composed from the operators, one function per result table."""
