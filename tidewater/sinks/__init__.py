"""Writers: routed tables, rolled text files, keyed tables, topic dumps."""
