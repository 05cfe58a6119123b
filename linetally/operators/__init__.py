"""DataFrame-to-DataFrame operators, grouped by the kind of input they analyse."""
