"""Jobs over the shop's tables: each reads the tables folder, runs operators and writes."""
