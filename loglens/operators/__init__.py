"""DataFrame -> DataFrame operators. They read no files and start no queries,
so the same code serves batch jobs and streaming micro-batches."""
