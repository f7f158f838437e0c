"""Plans: the star schema, the marts, incremental loads, export shapes and the jobs."""
