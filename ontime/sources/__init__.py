"""Where rows come from and go to: the landing listing, raw CSV files,
snapshots of pipeline state, and the layered store."""
