"""DataFrame-to-DataFrame transformations.

Bars are unique by symbol and date, so a symbol's history is bounded and windows partitioned by
symbol are safe. Rows per download, downloads per symbol and symbols per date are unbounded:
to avoid skew, those groups are either aggregated before the shuffle or split.
"""
