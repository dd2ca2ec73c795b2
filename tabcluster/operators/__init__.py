"""DataFrame-to-DataFrame steps. Each takes and returns a DataFrame and composes with ``df.transform``."""
