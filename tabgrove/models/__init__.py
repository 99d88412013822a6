"""Random forests and boosted trees: training, scoring, export and diagnostics."""
