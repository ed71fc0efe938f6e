"""Writers: published layers, replaced tables and the CSV report."""
