"""Reading and writing the position log, summaries, serving tables and extracts."""
