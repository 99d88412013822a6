"""Tree training on the non-zero entries of high-dimensional vectors.

Time and memory scale with the number of entries, not the number of slots. `binning` encodes entries
as bin codes, `table` keeps the deduplicated encoded rows on the executors, `columns` aggregates them
into histograms, `splits` searches those for splits, and `growth` runs the passes. Random forests
and boosting differ only in the statistics they aggregate and the split criterion.
"""
