"""Graph algorithms for block trees, coin flows and the address payment graph."""
