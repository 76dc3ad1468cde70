"""Salary trends across experience and expertise levels, for pay decisions."""
