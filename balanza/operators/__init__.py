"""DataFrame-to-DataFrame operators: concepts, rebasing, reports, totals, history, maintenance and merges."""
