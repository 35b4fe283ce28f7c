SELECT * FROM cogs_window
