"""Jobs: read a data folder, run the operators, store what the job owns, return the result."""
