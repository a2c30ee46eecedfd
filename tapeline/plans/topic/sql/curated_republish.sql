SELECT key, value_hex FROM frames WHERE source = 'curated'
