"""Generic DataFrame transformations, parameterized by column name and independent of any table.

Each operator assumes that a single hot key may account for a third of all rows, and documents how
it avoids sending that key to a single task.
"""
