"""Data quality checks that explain what a load accepts, rejects or drops."""
