"""The `shopstrata` CLI: one command per job, for interactive and scheduled runs."""
