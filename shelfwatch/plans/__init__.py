"""Jobs: operators wired to the tables in a data folder, one function per output."""
