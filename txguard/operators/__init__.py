"""DataFrame -> DataFrame steps of the fraud pipeline.

``cleaning`` (validity rules, one row per id, quarantine), ``windows``
(skew-safe trailing-window totals), ``features`` (the per-transaction feature
table), ``selection`` (time ranges, splits, ordering, samples, counts),
``messages`` (scoring records on the wire), ``models`` (registry, fitting,
persistence, scoring) and ``metrics`` (confusion counts, recall, ROC AUC).
"""
