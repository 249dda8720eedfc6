"""Ready-made jobs: each reads the retail tables under a base folder and
returns the result DataFrame (and, where the job publishes a table, writes it)."""
