"""DataFrame-to-DataFrame operators, grouped by subject.

``quality`` and ``explore`` check and describe the raw extracts; ``cleaning`` stages the
invoice feed; ``warehouse`` builds the star schema; ``sales`` reports on order lines;
``customers`` and ``cohorts`` analyse invoice customers; ``merchants`` reports card fees;
``approx`` gives sketch-based estimates. Operators take DataFrames, so they work on any
source with the declared columns.
"""
