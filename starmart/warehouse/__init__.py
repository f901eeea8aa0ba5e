"""Load the star schema into warehouses, promote it from staging and expose it to analysts."""
