"""Statistics and extracts that researchers derive from the panel.

The functions take typed role tables with readable measure names. Parameters ending in ``_rows``
expect all rows for a role; other role tables contain only the current record for each key.
"""
