"""DataFrame-to-DataFrame building blocks.

``parsing`` (the three parse policies, strict outcomes and counters, text
renderings), ``ranking`` (dense ranks, top values, top N, merging and
flattening lists), ``relational`` (filters, counts, numbered sorts, top k,
clustering), ``deliveries`` (copies, deliveries, lateness, record versions),
``jurisdictions`` (checks and resolution against the jurisdiction list) and
``sketches`` (distinct counts, quantiles, heavy hitters, samples).
"""
