"""Table-level operators: winners per key, upserts, appends, deletes, stores."""
