"""Reports on rental activity, customers, films and inventory."""
