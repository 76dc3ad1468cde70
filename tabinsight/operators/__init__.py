"""Generic DataFrame transformations that do not depend on any particular table.

All operators follow two conventions: NaN is treated as missing, and rows with a missing grouping key
are excluded from every group.
"""
