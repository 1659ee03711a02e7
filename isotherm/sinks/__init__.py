"""Writers that publish atomically and never overwrite or delete the output of an earlier run."""
