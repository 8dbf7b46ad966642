"""Generic DataFrame operators: reshaping, calendars, keys, checks, releases and measures."""
