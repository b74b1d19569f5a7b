"""Reading raw tables and partitions; writing partitions, tables and files."""
