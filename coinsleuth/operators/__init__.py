"""DataFrame operators: table writes and merges, raw and cleaned loads, collection and graph jobs."""
