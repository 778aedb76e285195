"""DataFrame-to-DataFrame building blocks.  Column names are parameters, so
the operators apply to any fact and dimension pair, not only sales."""
