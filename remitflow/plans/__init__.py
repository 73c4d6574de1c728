"""Jobs: read the tables, run the operators, write or return the results."""
