"""Sales, price, stock and supplier reports over the current rows of the feeds."""
