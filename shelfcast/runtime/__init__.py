"""Working with the cluster: the session, shared storage, and small tables of checked size."""
