"""Jobs: each reads the stored tables under a data folder and returns (or writes) a result."""
