"""DataFrame-to-DataFrame transformations.

Operators do not read sources or write to sinks. Most are lazy; those that checkpoint or count run eagerly.
"""
