"""Extractors for economic indicators. Each selects the rows and columns of a wide export that form its series."""
