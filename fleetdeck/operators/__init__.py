"""Reusable DataFrame operators the reports are built from.

``filters``     look-back, same-day and find filters; sum conventions
``validation``  declared rules, violation lists, accepted/rejected splits
``latest``      newest row per key as a partial aggregate
``topk``        top-k, ranked top-k per group, NaN-aware sort keys
``sequence``    ordered scans per key that split hot keys over time buckets
``asof``        bounded as-of join on (key, time bucket)
``reshape``     flattening, date detection, pivots, shares, hierarchy totals
``graph``       shortest distances and connected components in join rounds
"""
