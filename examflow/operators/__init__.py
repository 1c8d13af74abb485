"""DataFrame -> DataFrame transforms. None starts a session, reads or writes."""
