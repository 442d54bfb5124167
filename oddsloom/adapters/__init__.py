"""Adapters that normalise publishers' forecasts to the common schema, one per source format.

Publisher-specific labels and layouts are configured through an adapter's fields rather than hard-coded. Each step is
a separate method, so intermediate results can be inspected.
"""
