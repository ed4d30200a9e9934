"""Jobs that update warehouse tables. Each is safe to rerun after a failure."""
