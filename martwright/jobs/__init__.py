"""Jobs that load the warehouse tables. Each is idempotent and safe to rerun after an interruption."""
