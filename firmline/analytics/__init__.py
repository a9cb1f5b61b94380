"""Read-only analytical queries over the warehouse and the register."""
