"""Jobs: read a table folder (or a store), run operators, write results."""
