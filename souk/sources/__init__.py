"""Table schemas, the table store, snapshot loading and the form log."""
