"""Writers: staged intermediate tables, published tables, quarantine and reports."""
