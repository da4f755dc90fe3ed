"""Output sinks for directories, tables, databases, message brokers, row writers and the console."""
