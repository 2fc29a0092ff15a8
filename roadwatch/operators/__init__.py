"""DataFrame -> DataFrame transformations, usable with ``df.transform``."""
