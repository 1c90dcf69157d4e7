"""DataFrame -> DataFrame operators of the replication dataflow."""
