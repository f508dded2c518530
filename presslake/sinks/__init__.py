"""Output sinks: transactional table writes, merges and SQL catalog integration."""
