"""Reports and fact tables built from the orders star schema."""
