"""Job plans over the shop's tables: the star schema, loads, refreshes and reports."""
