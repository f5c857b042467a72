"""Cell-level table views and cell write logs."""
