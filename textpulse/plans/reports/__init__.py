"""Reports built on the analysis results, covering communities, entities, threads and word lists."""
