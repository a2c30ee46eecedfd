"""Market analytics on the curated table. Every function takes the table's rows as stored."""
