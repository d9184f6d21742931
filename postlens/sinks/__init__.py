"""Report writers and readers."""
