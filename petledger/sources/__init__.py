"""Readers and writers: the raw export feed, the persisted star, JDBC and the serving store."""
