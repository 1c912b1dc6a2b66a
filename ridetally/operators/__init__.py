"""Reusable DataFrame transformations: cleaning, labelling, totals, ranks and quantiles."""
