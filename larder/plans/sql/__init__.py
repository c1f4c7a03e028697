"""DuckDB statements stating what the named jobs return, used to test them."""
