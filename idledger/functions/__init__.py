"""Column expressions shared by the jobs: request keys, reply and payload JSON."""
