"""Jobs that size, score and replay the backlog of posts without a result."""
