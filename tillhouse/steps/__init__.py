"""Individual warehouse transformations, each run in isolation on a full table from an export.

The jobs combine these steps into one query plan. Use them to debug unexpected results by checking a single rule
against real data, or as minimal usage examples for the functions and operators.
"""
