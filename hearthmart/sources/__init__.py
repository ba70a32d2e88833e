"""Reading the operational tables and storing the warehouse's own tables."""
