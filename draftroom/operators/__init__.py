"""Generic DataFrame transformations that take column names and contain no football-specific logic.

Operators that scan their input more than once document this. Call `workspace.materialize` on an
expensive input first.
"""
