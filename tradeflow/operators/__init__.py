"""DataFrame operators of the clearing system.

Each operator takes and returns DataFrames.  Parsing, lookup, clearing and
totals work unchanged on streaming input; ranking, key checks and sorts take
bounded input.
"""
