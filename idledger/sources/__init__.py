"""Reading tables and the source list, file checks, and the working-table store."""
